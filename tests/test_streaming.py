"""Streams over files that arrive in two rounds, with a restart in between."""

from pyspark.sql import functions as F

from tessera.plans import hospital as H
from tessera.plans import runs as R
from tessera.sources.schemas import HOSPITAL
from tessera.streaming import jobs, readmissions
from tessera.tables import read_table
from tests.builders import encounter, rows


def arrive(df, target, chunks, first, last):
    keyed = df.withColumn("__chunk", F.pmod(F.monotonically_increasing_id(), F.lit(chunks)))
    for i in range(first, last):
        keyed.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.mode("append").parquet(target)


def two_rounds(spark, df, base, start):
    arrive(df, f"{base}/src", 6, 0, 3)
    start(f"{base}/src", df.schema, f"{base}/cp", f"{base}/out")
    arrive(df, f"{base}/src", 6, 3, 6)
    start(f"{base}/src", df.schema, f"{base}/cp", f"{base}/out")
    return f"{base}/out"


def test_year_counts_stream(spark, sf001, tmp_path):
    enc = read_table(spark, sf001, "encounters")
    out = two_rounds(spark, enc, str(tmp_path), lambda s, sc, cp, o: jobs.encounters_per_year_stream(spark, s, sc, cp, o))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, H.encounters_per_year(enc).collect()))


def test_run_outcome_stream_drops_late_repeats(spark, sf001, tmp_path):
    runs = read_table(spark, sf001, "runs")
    late_copy = runs.limit(5)
    both = runs.unionByName(late_copy)
    out = two_rounds(spark, both, str(tmp_path), lambda s, sc, cp, o: jobs.run_outcome_counts_stream(spark, s, sc, cp, o))
    assert tuple(spark.read.parquet(out).first()) == tuple(R.run_outcome_counts(runs).first())


def test_readmission_stream_with_late_rows(spark, sf001, tmp_path):
    enc = read_table(spark, sf001, "encounters")
    shuffled = enc.orderBy(F.xxhash64("id"))  # arrival order unrelated to start times
    out = two_rounds(spark, shuffled, str(tmp_path), lambda s, sc, cp, o: readmissions.readmissions_stream(spark, s, sc, cp, o))
    assert tuple(readmissions.readmission_totals(spark, out).first()) == tuple(H.readmitted_patients(enc).first())


def test_procedure_counts_stream(spark, sf001, tmp_path):
    procs = read_table(spark, sf001, "procedures")
    out = two_rounds(spark, procs, str(tmp_path), lambda s, sc, cp, o: jobs.procedure_code_counts_stream(spark, s, sc, cp, o))
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(out).collect()}
    exp = procs.groupBy("code", "description").agg(F.count(F.lit(1)), F.sum(F.nanvl("base_cost", F.lit(None))))
    for r in exp.collect():
        n, total = got[(r[0], r[1])]
        assert n == r[2] and (total is None and r[3] is None or abs(total - r[3]) < 1e-6)


def test_readmissions_are_judged_by_the_latest_stop_before(spark):
    day = readmissions.DAY
    stays = [(0, "a", 90 * day), (10 * day, "b", 11 * day), (100 * day, "c", None), (100 * day, "d", 101 * day), (131 * day, "e", 0)]
    assert readmissions.judge(stays, None, 30) == (101 * day, 3)  # c and d after a, e exactly 30 days after d
    assert readmissions.judge(stays[4:], 101 * day - 1, 30) == (101 * day - 1, 0)
    assert readmissions.judge([], None, 30) == (None, 0)


def test_a_late_long_stay_changes_later_years(spark, tmp_path):
    """The made-up stay that arrives last reaches over two years and undoes a readmission."""
    first = [encounter("a", "2018-01-01T00:00Z", "2018-01-02T00:00Z"), encounter("b", "2020-03-01T00:00Z", "2020-03-02T00:00Z"),
             encounter("c", "2020-03-10T00:00Z", "2020-03-11T00:00Z")]
    late = [encounter("long", "2018-01-05T00:00Z", "2020-03-20T00:00Z"), first[0]]
    found = []
    for stays in (first, late):
        rows(spark, "encounters", stays).coalesce(1).write.mode("append").parquet(f"{tmp_path}/src")
        readmissions.readmissions_stream(spark, f"{tmp_path}/src", HOSPITAL["encounters"], f"{tmp_path}/cp", f"{tmp_path}/out")
        found.append(tuple(readmissions.readmission_totals(spark, f"{tmp_path}/out").first()))
    assert found == [(1, 1), (1, 1)]  # c after b, then long after a instead
