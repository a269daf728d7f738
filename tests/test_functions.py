import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    duration_seconds,
    first_line,
    format_size,
    format_time,
    parse_utc,
    records_from_name,
    utc_quarter,
    utc_year,
)
from tessera.functions.counters import first_counter, last_line_counter


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, parses",
    [
        ("2022-03-13T01:30:00Z", True),
        ("2022-03-13T03:30Z", True),
        ("2020-02-30T10:00:00Z", False),
        ("bad", False),
        ("", False),
        ("N/A", False),
        ("2019/03/01 10:00", False),
        ("2022-03-13T01:30:00Z ", False),
        ("2022-03-13t01:30:00Z", False),
        ("2022-03-13T01:30:00Z\n", False),
        (None, False),
    ],
)
def test_parse_utc(spark, text, parses):
    assert (one(spark, parse_utc("v"), text) is not None) == parses


def test_duration_independent_of_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2022-03-13T01:30:00Z", "2022-03-13T03:30Z")], "a string, b string")
        row = df.select(duration_seconds("a", "b").alias("d"), utc_year(parse_utc("a")).alias("y")).first()
        assert row["d"] == 7200
        edge = spark.createDataFrame([("2021-12-31T23:59:59Z",), ("2022-01-01T00:00:00Z",)], "v string")
        got = [tuple(r) for r in edge.select(utc_year(parse_utc("v")), utc_quarter(parse_utc("v"))).collect()]
        assert got == [(2021, 4), (2022, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("t, label", [(59.5, "59.50s"), (61.5, "1m 1.50s"), (0.0, "0.00s"), (None, None)])
def test_format_time(spark, t, label):
    assert one(spark, format_time("v"), t, "v double") == label


@pytest.mark.parametrize("b, label", [(512, "512B"), (1023, "1023B"), (1024, "1.00KB"), (1048576, "1.00MB"), (0, "0B")])
def test_format_size(spark, b, label):
    assert one(spark, format_size("v"), b, "v bigint") == label


@pytest.mark.parametrize("name, n", [("knn_6_1000.csv", 1000), ("knn_6_100000.csv", 100000), ("weird.csv", None), ("a_b_x.csv", None)])
def test_records_from_name(spark, name, n):
    assert one(spark, records_from_name("v"), name) == n


def test_first_line(spark):
    assert one(spark, first_line("v"), "  boom here \nat x\n") == "boom here"
    assert one(spark, first_line("v"), "\tboom\r\nat x") == "boom"
    assert one(spark, first_line("v"), "\nat x") == ""
    assert one(spark, first_line("v"), None) is None


def test_counters(spark):
    log = "Launched map tasks=3\nBytes Read=12\nBytes Read=99\nTotal time spent by all maps in occupied slots (ms)= 40\nTotal time spent by all maps (ms)=7\n"
    df = spark.createDataFrame([(log,)], "v string")
    row = df.select(
        first_counter("v", "Bytes Read").alias("br"),
        first_counter("v", "Bytes Written").alias("bw"),
        first_counter("v", "Launched map tasks").alias("mt"),
        last_line_counter("v", "Total time spent by all maps").alias("mm"),
        last_line_counter("v", "Total time spent by all reduces").alias("rr"),
    ).first()
    assert tuple(row) == (12, 0, 3, 7, 0)


def test_only_the_first_occurrence_counts(spark):
    assert one(spark, first_counter("v", "Bytes Read"), "Bytes Read=?\nBytes Read=7\n") == 0


def test_text_that_is_no_number_is_missing(spark):
    from tessera.functions import nan_to_null

    assert [one(spark, nan_to_null("v"), text) for text in ["1.5", "n/a", "NaN", "", None]] == [1.5, None, None, None, None]


def test_last_line_without_digits_is_zero(spark):
    log = "Total time spent by all maps=5\nTotal time spent by all maps=oops\n"
    assert one(spark, last_line_counter("v", "Total time spent by all maps"), log) == 0


def test_decimal_guard(spark):
    from tessera.functions import is_decimal

    got = [one(spark, is_decimal("v"), x) for x in ["1", "-2.5", ".5", "1e3", "n/a", "", " 1", None, "NaN"]]
    assert got == [True, True, True, True, False, False, False, False, False]
    assert spark.createDataFrame([(1.0,)], "v double").select(F.lit(1)).count() == 1


def test_count_labels_and_rounding(spark):
    from tessera.functions.labels import count_label
    from tessera.functions.numbers import round_to

    assert one(spark, count_label("v"), 50000, "v bigint") == "50K"
    assert one(spark, count_label("v", "grouped"), 50000, "v bigint") == "50,000"
    assert one(spark, round_to("v", 0), 2.5, "v double") == 2.0
    assert one(spark, round_to("v", 0), 3.5, "v double") == 4.0
    assert one(spark, round_to("v", 4), 0.00544615, "v double") == 0.0054
    assert one(spark, round_to("v", None), 1.23456, "v double") == 1.23456
