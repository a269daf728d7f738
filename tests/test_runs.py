import pytest

from tessera.plans import runs as R
from tessera.plans import runs_sql as S
from tests.compare import assert_same, duck, rows_of

DUCKDB_CHECKS = [(n, getattr(S, n), n in ("RUN_FASTEST", "RUN_SLOWEST")) for n in dir(S) if n.isupper() and not n.startswith("_")]


@pytest.mark.parametrize("name, sql, ordered", DUCKDB_CHECKS, ids=[o[0] for o in DUCKDB_CHECKS])
def test_matches_duckdb(spark, root, name, sql, ordered):
    assert_same(rows_of(getattr(R, f"{name.lower()}_job")(spark, root)), duck(root, sql), ordered)


RUN_SCHEMA = (
    "test_id long, data_file string, data_size long, block_size string, block_size_bytes long, num_mappers int, "
    "num_reducers int, success boolean, execution_time_sec double, map_time_ms long, reduce_time_ms long, error string"
)


def run(test_id, size=1000, reducers=2, mappers=2, ok=True, t=10.0, error=None, block="64MB"):
    return (test_id, f"knn_6_{size}.csv", size, block, 64 << 20, mappers, reducers, ok, t, 0, 0, error)


def test_group_of_one_has_null_deviation(spark):
    runs = spark.createDataFrame([run(1, reducers=2), run(2, reducers=4, t=3.0), run(3, reducers=4, t=5.0)], RUN_SCHEMA)
    got = {r["num_reducers"]: r["std_time"] for r in R.factor_stats(runs, "num_reducers").collect()}
    assert got[2] is None and got[4] == pytest.approx(2 ** 0.5)


def test_repeated_runs_count_once(spark):
    runs = spark.createDataFrame([run(1), run(1), run(2, ok=False, t=0.3, error="boom\nat x")], RUN_SCHEMA)
    assert tuple(R.run_outcome_counts(runs).first()) == (2, 1, 1)
    summary = R.run_failure_summary(runs).first()
    assert (summary["failed"], summary["runs"], summary["top_error"]) == (1, 2, "boom")


def test_speedup_and_ties(spark):
    runs = spark.createDataFrame([run(5, t=2.0), run(3, t=2.0), run(4, t=8.0), run(9, t=8.0)], RUN_SCHEMA)
    assert tuple(R.run_speedup(runs).first()) == (3, 2.0, 4, 8.0, 4.0)
    assert [r["test_id"] for r in R.extreme_runs(runs, 2).collect()] == [3, 5]
    assert [r["test_id"] for r in R.extreme_runs(runs, 2, slowest=True).collect()] == [4, 9]


def test_no_successful_runs_gives_no_speedup_row(spark):
    runs = spark.createDataFrame([run(1, ok=False)], RUN_SCHEMA)
    assert R.run_speedup(runs).count() == 0


def test_distribution_whiskers(spark):
    times = [1.0, 2.0, 3.0, 4.0, 100.0]
    runs = spark.createDataFrame([run(i, t=t) for i, t in enumerate(times)], RUN_SCHEMA)
    r = R.run_distribution(runs).first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_grid_includes_missing_settings(spark):
    runs = spark.createDataFrame([run(1, size=1000, reducers=2), run(2, size=5000, reducers=4, ok=False)], RUN_SCHEMA)
    grid = {(r["data_size"], r["num_reducers"]): (r["runs"], r["successful"]) for r in R.run_grid_coverage(runs).collect()}
    assert grid == {(1000, 2): (1, 1), (1000, 4): (0, 0), (5000, 2): (0, 0), (5000, 4): (1, 0)}


def test_throughput_labels(spark):
    runs = spark.createDataFrame([run(1, size=1000, t=59.5), run(2, size=100000, t=61.5), run(3, ok=False, t=0.4)], RUN_SCHEMA)
    files = spark.createDataFrame([("knn_6_1000.csv", 1000, 1024)], "data_file string, records long, file_size long")
    got = {r["test_id"]: r for r in R.run_throughput(runs, files).collect()}
    assert (got[1]["time_label"], got[1]["size_label"], got[1]["file_size"]) == ("59.50s", "1.00KB", 1024)
    assert (got[2]["time_label"], got[2]["size_label"], got[2]["file_size"]) == ("1m 1.50s", "0B", 0)
    assert got[1]["records_per_sec"] == pytest.approx(1000 / 59.5)
    assert got[3]["records_per_sec"] is None and got[3]["mb_per_sec"] is None


def test_performance_analysis_writes_tables_and_findings(spark, sf001, tmp_path):
    import os

    from tessera.tables import read_table

    runs = read_table(spark, sf001, "runs")
    findings = dict(rows_of(R.performance_analysis(runs, str(tmp_path), "20270110_120000")))
    total, ok, failed = R.run_outcome_counts(runs).first()
    assert (findings["total_tests"], findings["successful_tests"], findings["failed_tests"]) == (total, ok, failed)
    speed = R.run_speedup(runs).first()
    assert findings["speedup"] == pytest.approx(speed["speedup"])
    for factor, range_sec, share in rows_of(R.run_factor_impact(runs)):
        assert findings[f"range_sec_{factor}"] == pytest.approx(range_sec)
        assert findings[f"share_pct_{factor}"] == pytest.approx(share)
    for name in ("stats_by_reducers", "pivot", "fastest", "distribution"):
        assert os.path.isdir(tmp_path / "analysis" / name)
    assert os.path.isdir(tmp_path / "knn_results_20270110_120000.csv")
    assert os.path.isdir(tmp_path / "knn_report_20270110_120000.json")
