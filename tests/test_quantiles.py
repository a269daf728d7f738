"""Exact and approximate quartiles of groups of every size."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.quantiles import approximate_quartiles, quartiles
from tessera.plans.hospital import procedure_duration_by_code
from tests.builders import rows


def test_quartiles_of_groups_of_every_size(spark):
    chance = random.Random(1)
    values = {size: [float(chance.randrange(size * 2)) for _ in range(size)] for size in range(1, 121)}
    data = [(size, value) for size, some in values.items() for value in some] + [(5, None), (500, None)]
    df = spark.createDataFrame(data, "team int, v double")
    exact = {row.team: row for row in quartiles(df, "team", "v").collect()}
    assert exact.keys() == values.keys()
    near = dict(df.where("v is not null").groupBy("team").agg(approximate_quartiles("v")).collect())
    for size, some in values.items():
        row = exact[size]
        assert row.n == size and np.allclose(row[2:], np.quantile(some, [0.25, 0.5, 0.75]))
        for share, value in zip((0.25, 0.5, 0.75), near[size]):
            places = [place for place, other in enumerate(sorted(some)) if other == value]
            assert min(abs(place - share * (size - 1)) for place in places) <= max(0.01 * size, 0.5)


def test_a_group_of_distinct_values_is_spread_over_tasks(spark):
    df = spark.range(100_000).select(F.lit("one").alias("team"), "id")
    assert [tuple(row) for row in quartiles(df, "team", "id").collect()] == [("one", 100_000, 24999.75, 49999.5, 74999.25)]


def test_procedure_lengths_by_hand(spark):
    times = [("a", "10:00", "10:10"), ("a", "10:00", "10:30"), ("b", "10:00", "09:00"), ("b", "10:00", "10:00"), ("b", "10:00", "12:00"), ("c", "10:00", None)]
    data = [{"code": c, "start_time": f"2021-01-01T{a}Z", "stop_time": b and f"2021-01-01T{b}:00Z"} for c, a, b in times]
    found = procedure_duration_by_code(rows(spark, "procedures", data)).collect()
    assert [tuple(row) for row in found] == [("b", 3, -1800.0, 0.0, 3600.0, 5400.0), ("a", 2, 900.0, 1200.0, 1500.0, 600.0)]
