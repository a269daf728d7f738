"""Claims reports by hand and against SQL. All rows are made up."""

import math

from tessera.plans import claims, claims_sql
from tests.builders import encounter, rows
from tests.compare import assert_same, duck, rows_of

DAY = "2021-01-01T10:00Z"


def test_audit_by_hand(spark):
    def visit(id, base, total):
        return encounter(id, DAY, claim=total) | {"base_encounter_cost": base}

    visits = [visit("a", 10.0, 35.5), visit("a", 10.0, 35.5), visit("b", 5.0, 5.0), visit("c", math.nan, 1.0), visit("d", 9.0, 3.0)]
    costs = [("a", 20.0), ("a", None), ("a", math.nan), ("a", 5.25), ("A", 7.0), ("d", -1.0), ("d", -1.0)]
    items = [{"start_time": DAY, "encounter": id, "base_cost": cost} for id, cost in costs]
    found = claims.claim_line_item_audit(rows(spark, "encounters", visits), rows(spark, "procedures", items)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", 10.0, 4, 25.25, 35.5, 0.25),
        ("b", 5.0, 0, 0.0, 5.0, 0.0),
        ("c", None, 0, 0.0, 1.0, None),
        ("d", 9.0, 2, -2.0, 3.0, -4.0),
    ]


def test_coverage_by_hand(spark):
    visits = [
        encounter("a", DAY, claim=10.0, coverage=5.0, payer="p1"), encounter("a", DAY, claim=10.0, coverage=5.0, payer="p1"),
        encounter("b", DAY, claim=80.0, coverage=0.0, payer="p1"), encounter("c", DAY, claim=None, coverage=9.0, payer="p1"),
        encounter("d", DAY, claim=1.0, coverage=math.nan, payer="p1"), encounter("e", DAY, claim=1.0, coverage=2.0, payer="p1", cls=None),
        encounter("f", DAY, claim=0.0, coverage=0.0, payer=None), encounter("g", DAY, claim=4.0, coverage=1.0, payer="p9"),
    ]
    payers = rows(spark, "payers", [{"id": "p1", "name": "One"}])
    found = claims.payer_coverage_ratio_by_class(rows(spark, "encounters", visits), payers).collect()
    assert {tuple(row) for row in found} == {
        ("p1", "One", "ambulatory", 3, 10.0, 100.0, 0.1),
        ("p1", "One", None, 1, 2.0, 1.0, 2.0),
        (None, None, "ambulatory", 1, 0.0, 0.0, None),
        ("p9", None, "ambulatory", 1, 1.0, 4.0, 0.25),
    }


def test_match_sql(spark, root):
    assert_same(rows_of(claims.claim_line_item_audit_job(spark, root)), duck(root, claims_sql.CLAIM_LINE_ITEM_AUDIT))
    assert_same(rows_of(claims.payer_coverage_ratio_by_class_job(spark, root)), duck(root, claims_sql.PAYER_COVERAGE_RATIO_BY_CLASS))
