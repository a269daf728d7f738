"""The daily census by hand, against all moments of random stays, and against SQL."""

import random
from datetime import datetime, timedelta

from tessera.plans.census import organization_daily_census, organization_daily_census_job
from tessera.plans.census_sql import ORGANIZATION_DAILY_CENSUS
from tests.builders import encounter, rows
from tests.compare import assert_same, duck, rows_of


def census(spark, stays):
    places = rows(spark, "organizations", [{"id": "o1", "name": "One"}])
    found = organization_daily_census(rows(spark, "encounters", stays), places).collect()
    return {(row.organization_id, str(row.day)): tuple(row)[1:2] + tuple(row)[3:] for row in found}


def test_by_hand(spark):
    stays = [
        encounter("a", "2021-01-01T22:00Z", "2021-01-03T00:00Z"),  # ends at midnight: not there on the 3rd
        encounter("b", "2021-01-02T10:00Z", "2021-01-02T11:00:00Z"),
        encounter("c", "2021-01-02T11:00Z", "2021-01-02T12:00Z", patient="p2"),  # comes as b leaves
        encounter("d", "2021-01-02T09:00Z", "2021-01-02T09:00Z"),
        encounter("e", "2021-01-02T09:00Z", "2021-01-01T09:00Z"),
        encounter("f", "2021-01-02T09:00Z"),
        encounter("g", "bad", "2021-01-02T09:00Z"),
        encounter("h", "2021-01-05T00:00Z", "2021-01-05T00:01Z", org="unknown", patient=None),
        encounter("i", "2021-01-05T00:00Z", "2021-01-05T00:01Z", org=None),
    ]
    assert census(spark, stays + stays[:2]) == {
        ("o1", "2021-01-01"): ("One", 1, 1, 1),
        ("o1", "2021-01-02"): ("One", 3, 2, 2),
        ("unknown", "2021-01-05"): (None, 1, 0, 1),
    }
    assert census(spark, []) == {}


def test_peaks_equal_a_look_at_every_hour(spark):
    chance, begin, stays, hours = random.Random(2), datetime(2021, 3, 1), [], {}
    for number in range(300):
        start = chance.randrange(24 * 20)
        stop = start + chance.choice([1, 2, 5, 24 - start % 24, 30, 100])
        org = chance.choice(["o1", "o1", "o1", "o2"])
        first, last = (f"{begin + timedelta(hours=hour):%Y-%m-%dT%H:%MZ}" for hour in (start, stop))
        stays.append(encounter(str(number), first, last, patient=f"p{number % 40}", org=org))
        for hour in range(start, stop):
            hours.setdefault((org, hour), set()).add(number)
    expected = {}
    for (org, hour), present in hours.items():
        day = expected.setdefault((org, str((begin + timedelta(hours=hour)).date())), [set(), 0])
        day[0] |= present
        day[1] = max(day[1], len(present))
    found = census(spark, stays)
    assert {key: (len(ids), len({n % 40 for n in ids}), peak) for key, (ids, peak) in expected.items()} == {
        key: row[1:] for key, row in found.items()
    }


def test_matches_sql(spark, root):
    assert_same(rows_of(organization_daily_census_job(spark, root)), duck(root, ORGANIZATION_DAILY_CENSUS))
