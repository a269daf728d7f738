"""Risk of return: outcomes by hand, features that never look ahead, error below the base rate."""

from datetime import date

from pyspark.sql import functions as F

from tessera.plans import returns
from tessera.tables import read_table
from tests.builders import encounter, rows


def test_returns_by_hand(spark):
    day = "2021-03-{:02d}T10:00Z".format
    stays = [
        encounter("first", day(1), day(2)),
        encounter("during", day(2), day(2)),  # starts as the first one ends: a return to it, not to itself
        encounter("after 30 days", "2021-04-01T10:00:00Z", "2021-04-01T11:00:00Z"),
        encounter("no stop", "2021-05-01T11:00:00Z"),
        encounter("backwards", day(9), day(8), patient="p2"),
        encounter("alone", day(1), day(3), patient="p2"),
        encounter("nobody", day(1), day(3), patient=None),
        encounter("nobody too", day(3), day(4), patient=None),
    ]
    found = returns.discharges(rows(spark, "encounters", stays + stays[:1])).collect()
    assert {row.encounter_id: row.returned for row in found} == {
        "first": True,
        "during": True,
        "after 30 days": True,  # the one without a stop starts exactly 30 days later
        "alone": True,  # by the encounter whose times are in the wrong order
        "nobody": False,
        "nobody too": False,
    }


def test_risk_beats_the_base_rate_and_never_looks_ahead(spark, sf001):
    encounters = read_table(spark, sf001, "encounters")
    found = returns.return_risk(encounters).toPandas().set_index("encounter_id")
    assert found.index.is_unique and found.risk.between(0, 1).all()
    known = returns.discharges(encounters).where(F.col("stopped") + 30 * 86400 < 1640995200)
    share = known.agg(F.avg(F.col("returned").cast("int"))).first()[0]
    error, base = (((guess - found.returned) ** 2).mean() for guess in (found.risk, share))
    assert error < 0.97 * base

    # as if the export had ended in mid-2022: earlier discharges keep their risks
    earlier = returns.return_risk(encounters.where("start_time < '2022-07'")).toPandas().set_index("encounter_id")
    stops = encounters.where("stop_time < '2022-07' and start_time < '2022-07'").select("id").distinct().toPandas().id
    both = found.index.intersection(earlier.index).intersection(stops)
    assert len(both) > 50 and (found.risk[both] - earlier.risk[both]).abs().max() < 1e-6


def test_without_anything_to_learn_from(spark):
    late = [encounter("a", "2022-03-01T10:00Z", "2022-03-01T11:00Z")]
    assert [tuple(row) for row in returns.return_risk(rows(spark, "encounters", late)).collect()] == [("a", False, 0.0)]
    assert returns.return_risk(rows(spark, "encounters", [])).count() == 0
    assert returns.return_risk(rows(spark, "encounters", late), since=date(2023, 1, 1)).count() == 0
