"""Analytics over job-run logs: one row per run of a benchmarked job, with its
settings (data size, block size, mapper and reducer counts), outcome and time.

Run logs may hold the same run twice; rows with equal ``test_id`` are copies, so
reports de-duplicate on ``test_id``. Unless stated otherwise, statistics use
successful runs with a known execution time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import first_line, format_size, format_time, records_from_name
from tessera.functions.counters import first_counter, last_line_counter
from tessera.operators.quantiles import approximate_quartiles, quartiles
from tessera.tables import read_table, stored

TIME = "execution_time_sec"
FACTORS = ["data_size", "block_size", "num_mappers", "num_reducers"]
IMPACT_FACTORS = ["num_reducers", "num_mappers", "block_size", "data_size"]
SETTING = ["data_size", "block_size", "num_mappers", "num_reducers"]
RUN_LEVELS = [2, 4, 8]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run (rows with equal test_id are copies)."""
    return runs.dropDuplicates(["test_id"])


def timed_successes(runs: DataFrame, metric: str = TIME) -> DataFrame:
    """Distinct successful runs with a non-NULL metric."""
    return distinct_runs(runs).where(F.col("success") & F.col(metric).isNotNull())


def run_factor_levels(runs: DataFrame, factors: list[str] = FACTORS) -> DataFrame:
    """Distinct non-NULL levels, as text, of each factor among successful runs."""
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])
    return (
        runs.where(F.col("success"))
        .select(F.explode(pairs).alias("p"))
        .select("p.factor", "p.level")
        .where(F.col("level").isNotNull())
        .distinct()
    )


def run_outcome_counts(runs: DataFrame) -> DataFrame:
    """Distinct runs, successful ones and failed ones."""
    return distinct_runs(runs).agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count_if(F.col("success")).alias("successful_tests"),
        F.count_if(~F.col("success")).alias("failed_tests"),
    )


def factor_stats(runs: DataFrame, factor: str, metric: str = TIME) -> DataFrame:
    """Mean, min, max, sample standard deviation (NULL for one run) and count per level."""
    return timed_successes(runs, metric).groupBy(factor).agg(
        F.avg(metric).alias("mean_time"),
        F.min(metric).alias("min_time"),
        F.max(metric).alias("max_time"),
        F.stddev_samp(metric).alias("std_time"),
        F.count(F.lit(1)).alias("runs"),
    )


def run_pivot(runs: DataFrame, row: str = "num_mappers", col: str = "num_reducers", levels=RUN_LEVELS, metric: str = TIME) -> DataFrame:
    """Mean time with ``row`` levels as rows and ``col`` levels as columns
    ``reducers_<level>``. The column levels are given, so no extra pass finds them."""
    pivoted = timed_successes(runs, metric).groupBy(row).pivot(col, list(levels)).agg(F.avg(metric))
    return pivoted.select(row, *[F.col(str(v)).alias(f"reducers_{v}") for v in levels])


def run_pivot_detail(runs: DataFrame, metric: str = TIME, levels=RUN_LEVELS) -> DataFrame:
    """Mean time with (data size, block size) rows and (mappers, reducers) columns ``m<M>_r<R>``."""
    names = [f"m{m}_r{r}" for m in levels for r in levels]
    key = F.concat(F.lit("m"), F.col("num_mappers").cast("string"), F.lit("_r"), F.col("num_reducers").cast("string"))
    pivoted = (
        timed_successes(runs, metric)
        .withColumn("__cell", key)
        .groupBy("data_size", "block_size")
        .pivot("__cell", names)
        .agg(F.avg(metric))
    )
    return pivoted.select("data_size", "block_size", *names)


def run_interaction_means(runs: DataFrame, a: str = "num_mappers", b: str = "num_reducers", metric: str = TIME) -> DataFrame:
    """Mean time and run count for each (a, b) combination present, in long form."""
    return timed_successes(runs, metric).groupBy(a, b).agg(
        F.avg(metric).alias("mean_time"), F.count(F.lit(1)).alias("runs")
    )


def extreme_runs(runs: DataFrame, n: int = 10, slowest: bool = False, metric: str = TIME) -> DataFrame:
    """The n fastest (or slowest) runs, ties to the smaller test_id, ranked 1..n."""
    order = [F.desc(metric) if slowest else F.asc(metric), F.asc("test_id")]
    best = timed_successes(runs, metric).orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select("rank", "test_id", "data_size", "block_size", "num_mappers", "num_reducers", metric)


def run_best_per_group(runs: DataFrame, by: str = "data_size", metric: str = TIME) -> DataFrame:
    """The fastest run per level of ``by`` (smallest test_id on a tie)."""
    cols = ["test_id", "block_size", "num_mappers", "num_reducers", metric]
    best = F.min_by(F.struct(*cols), F.struct(F.col(metric), F.col("test_id")))
    return timed_successes(runs, metric).groupBy(by).agg(best.alias("b")).select(by, *[F.col(f"b.{c}").alias(c) for c in cols])


def run_speedup(runs: DataFrame, metric: str = TIME) -> DataFrame:
    """Best and worst runs (ties to the smaller test_id) and worst time / best time."""
    rec = F.struct(F.col("test_id"), F.col(metric).alias("t"))
    agg = timed_successes(runs, metric).agg(
        F.min_by(rec, F.struct(F.col(metric), F.col("test_id"))).alias("best"),
        F.min_by(rec, F.struct(-F.col(metric), F.col("test_id"))).alias("worst"),
    )
    return agg.where(F.col("best").isNotNull()).select(
        F.col("best.test_id").alias("best_test_id"),
        F.col("best.t").alias("best_time"),
        F.col("worst.test_id").alias("worst_test_id"),
        F.col("worst.t").alias("worst_time"),
        F.try_divide(F.col("worst.t"), F.when(F.col("best.t") != 0, F.col("best.t"))).alias("speedup"),
    )


def run_factor_impact(runs: DataFrame, factors: list[str] = IMPACT_FACTORS, metric: str = TIME) -> DataFrame:
    """Per factor, the largest minus the smallest group mean, and its share of the
    summed ranges. All factors come from one scan: rows are unpivoted to
    (factor, level) pairs and grouped once."""
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])
    means = (
        timed_successes(runs, metric)
        .select(F.explode(pairs).alias("p"), F.col(metric))
        .groupBy("p.factor", "p.level")
        .agg(F.avg(metric).alias("m"))
    )
    ranges = means.groupBy("factor").agg((F.max("m") - F.min("m")).alias("range_sec"))
    total = F.sum("range_sec").over(Window.partitionBy(F.lit(0)))
    return ranges.withColumn("share_pct", F.try_divide(F.col("range_sec") * 100.0, F.when(total != 0, total)))


def run_distribution(runs: DataFrame, by: str = "num_reducers", metric: str = TIME) -> DataFrame:
    """Box-plot figures per group: interpolated quartiles, whiskers at the furthest
    values within 1.5 IQR of the box, and the number of values beyond them.

    Whiskers and outliers need every value compared with its group's limits, so the
    quartiles, one row per group, are joined back (small enough for AQE to broadcast)."""
    rows = timed_successes(runs, metric).select(by, F.col(metric).alias("v"))
    boxes = stored(quartiles(rows, by, "v").withColumnRenamed("n", "runs"), "run-quartiles")
    iqr = F.col("q3") - F.col("q1")
    limits = boxes.withColumn("lo", F.col("q1") - 1.5 * iqr).withColumn("hi", F.col("q3") + 1.5 * iqr)
    joined = rows.join(limits.select(by, "lo", "hi"), by)
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("outliers"),
    )
    return boxes.join(whiskers, by).select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers", "runs")


def run_distribution_approx(runs: DataFrame, by: str = "num_reducers", metric: str = TIME, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group from a quantile sketch (rank error at most
    runs / accuracy); each reported value is one of the group's values."""
    q = approximate_quartiles(metric, accuracy)
    return (
        timed_successes(runs, metric)
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select(by, "runs", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def run_throughput(runs: DataFrame, data_files: DataFrame) -> DataFrame:
    """Per run: records (from the file name), input size (0 when unknown), records
    and MB per second for successful runs with a positive time, and labels."""
    files = data_files.select(F.col("data_file").alias("__file"), F.col("file_size").alias("__size"))
    joined = distinct_runs(runs).join(files, F.col("data_file") == F.col("__file"), "left")
    t = F.col(TIME)
    fast = F.col("success") & (t > 0)
    records = records_from_name("data_file")
    size = F.coalesce("__size", F.lit(0).cast("bigint"))
    return joined.select(
        "test_id",
        "data_file",
        records.alias("records"),
        size.alias("file_size"),
        F.when(fast, records / t).alias("records_per_sec"),
        F.when(fast, size / F.lit(1048576.0) / t).alias("mb_per_sec"),
        format_time(t).alias("time_label"),
        format_size(size).alias("size_label"),
    )


LOG_COUNTERS = {
    "map_tasks": "Launched map tasks",
    "reduce_tasks": "Launched reduce tasks",
    "bytes_read": "Bytes Read",
    "bytes_written": "Bytes Written",
}
LOG_TIMES = {"map_time_ms": "Total time spent by all maps", "reduce_time_ms": "Total time spent by all reduces"}
ERROR_TAIL_CHARS = 500


def run_log_counters(job_logs: DataFrame) -> DataFrame:
    """Per job log: task counts and bytes (first occurrence), map and reduce times
    (last line naming them) and, for failed runs, the last 500 characters."""
    logs = job_logs.dropDuplicates(["run_id"])
    return logs.select(
        "run_id",
        "success",
        *[first_counter("log", text).alias(name) for name, text in LOG_COUNTERS.items()],
        *[last_line_counter("log", text).alias(name) for name, text in LOG_TIMES.items()],
        F.when(~F.col("success"), F.right("log", F.lit(ERROR_TAIL_CHARS))).otherwise(F.lit("")).alias("error_tail"),
    )


def run_counters_enriched(runs: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Each run with the counters of its log (NULL without one); map and reduce
    times taken from the run when above 0, else from the log, else 0."""
    counters = run_log_counters(job_logs).select(
        F.col("run_id"),
        *LOG_COUNTERS.keys(),
        F.col("map_time_ms").alias("log_map_time_ms"),
        F.col("reduce_time_ms").alias("log_reduce_time_ms"),
    )
    joined = distinct_runs(runs).join(counters, F.col("test_id") == F.col("run_id"), "left")

    def pick(own: str, logged: str) -> Column:
        return F.when(F.col(own) > 0, F.col(own)).otherwise(F.coalesce(F.col(logged), F.lit(0).cast("bigint")))

    return joined.select(
        "test_id",
        "success",
        TIME,
        *LOG_COUNTERS.keys(),
        "log_map_time_ms",
        "log_reduce_time_ms",
        pick("map_time_ms", "log_map_time_ms").alias("map_time_ms"),
        pick("reduce_time_ms", "log_reduce_time_ms").alias("reduce_time_ms"),
    )


def run_failure_summary(runs: DataFrame) -> DataFrame:
    """Per setting with a failed run: failed runs, all runs and the most common
    first error line (ties to the smallest text, NULL last)."""
    runs = distinct_runs(runs)
    per_setting = runs.groupBy(*SETTING).agg(
        F.count_if(~F.col("success")).alias("failed"), F.count(F.lit(1)).alias("runs")
    ).where(F.col("failed") > 0)
    lines = (
        runs.where(~F.col("success"))
        .select(*SETTING, first_line("error").alias("line"))
        .groupBy(*SETTING, "line")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = lines.groupBy(*SETTING).agg(
        F.min_by("line", F.struct(-F.col("n"), F.col("line").isNull(), F.col("line"))).alias("top_error")
    )
    return per_setting.join(top, SETTING, "left").select(*SETTING, "failed", "runs", "top_error")


def run_grid_coverage(runs: DataFrame, metric: str = TIME) -> DataFrame:
    """Every combination of the distinct factor levels, with its run count,
    successful runs and mean time (NULL without a timed success).

    The levels of each factor are gathered in one aggregation and expanded by
    successive explodes, so the grid is built without a join."""
    runs = distinct_runs(runs)
    levels = runs.agg(*[F.collect_set(f).alias(f) for f in SETTING])
    grid = levels
    for f in SETTING:
        grid = grid.withColumn(f, F.explode(f))
    counts = runs.groupBy(*SETTING).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("success")).alias("successful"),
        F.avg(F.when(F.col("success"), F.col(metric))).alias("mean_time"),
    )
    joined = grid.join(counts, SETTING, "left")
    return joined.select(
        *SETTING,
        F.coalesce("runs", F.lit(0).cast("bigint")).alias("runs"),
        F.coalesce("successful", F.lit(0).cast("bigint")).alias("successful"),
        "mean_time",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runs")


def run_factor_levels_job(spark, root):
    return run_factor_levels(_runs(spark, root))


def run_outcome_counts_job(spark, root):
    return run_outcome_counts(_runs(spark, root))


def run_stats_by_data_size_job(spark, root):
    return factor_stats(_runs(spark, root), "data_size")


def run_stats_by_block_size_job(spark, root):
    return factor_stats(_runs(spark, root), "block_size")


def run_stats_by_mappers_job(spark, root):
    return factor_stats(_runs(spark, root), "num_mappers")


def run_stats_by_reducers_job(spark, root):
    return factor_stats(_runs(spark, root), "num_reducers")


def run_pivot_job(spark, root):
    return run_pivot(_runs(spark, root))


def run_pivot_detail_job(spark, root):
    return run_pivot_detail(_runs(spark, root))


def run_interaction_means_job(spark, root):
    return run_interaction_means(_runs(spark, root))


def run_fastest_job(spark, root):
    return extreme_runs(_runs(spark, root))


def run_slowest_job(spark, root):
    return extreme_runs(_runs(spark, root), slowest=True)


def run_best_per_group_job(spark, root):
    return run_best_per_group(_runs(spark, root))


def run_speedup_job(spark, root):
    return run_speedup(_runs(spark, root))


def run_factor_impact_job(spark, root):
    return run_factor_impact(_runs(spark, root))


def run_distribution_job(spark, root):
    return run_distribution(_runs(spark, root))


def run_distribution_approx_job(spark, root):
    return run_distribution_approx(_runs(spark, root))


def run_throughput_job(spark, root):
    return run_throughput(_runs(spark, root), read_table(spark, root, "data_files"))


def run_log_counters_job(spark, root):
    return run_log_counters(read_table(spark, root, "job_logs"))


def run_counters_enriched_job(spark, root):
    return run_counters_enriched(_runs(spark, root), read_table(spark, root, "job_logs"))


def run_failure_summary_job(spark, root):
    return run_failure_summary(_runs(spark, root))


def run_grid_coverage_job(spark, root):
    return run_grid_coverage(_runs(spark, root))


# ---------------------------------------------------------------------------
# Exports


def script_layout(runs: DataFrame, job_logs: DataFrame, data_files: DataFrame) -> DataFrame:
    """Runs in the script sweep's own layout: throughput and labels as in
    ``run_throughput``, map tasks and bytes from the run's job log (0 without one),
    and no predicted label."""
    through = run_throughput(runs, data_files)
    counters = run_log_counters(job_logs).select("run_id", "map_tasks", "bytes_read", "bytes_written")
    base = distinct_runs(runs).select("test_id", "block_size", "num_reducers", "success", TIME)
    joined = base.join(through, "test_id").join(counters, F.col("test_id") == F.col("run_id"), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "data_file",
        "records",
        "file_size",
        F.col("size_label").alias("file_size_str"),
        "block_size",
        "num_reducers",
        F.coalesce("map_tasks", zero).alias("num_mappers"),
        F.col(TIME).alias("execution_time"),
        F.col("time_label").alias("execution_time_str"),
        "success",
        F.lit(None).cast("string").alias("result"),
        F.coalesce("bytes_read", zero).alias("bytes_read"),
        F.coalesce("bytes_written", zero).alias("bytes_written"),
        F.col("records_per_sec").alias("throughput_records_per_sec"),
        F.col("mb_per_sec").alias("throughput_mb_per_sec"),
    )


def export_script_layout(runs: DataFrame, job_logs: DataFrame, data_files: DataFrame, root: str, stamp: str) -> DataFrame:
    """Write the script layout as timestamped CSV and JSON copies that also replace
    the latest copies; returns the latest CSV read back."""
    from tessera.sources.runs_io import write_snapshot
    from tessera.sources.schemas import SCRIPT_RUNS

    rows = script_layout(runs, job_logs, data_files)
    write_snapshot(rows, root, stamp, "json", SCRIPT_RUNS)
    return write_snapshot(rows, root, stamp, "csv", SCRIPT_RUNS)


def performance_findings(runs: DataFrame, metric: str = TIME) -> DataFrame:
    """The sweep's findings as (finding, value) rows: outcome counts, best and
    worst runs and their speedup, mean time per reducer count, and each factor's
    range of means and share."""
    outcome = run_outcome_counts(runs)
    speed = run_speedup(runs, metric)
    reducers = factor_stats(runs, "num_reducers", metric)
    impact = run_factor_impact(runs, metric=metric)

    def rows(df: DataFrame, pairs) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("finding"), v.cast("double").alias("value")) for n, v in pairs])).alias("r")).select("r.*")

    parts = [
        rows(outcome, [(c, F.col(c)) for c in ("total_tests", "successful_tests", "failed_tests")]),
        rows(speed, [(c, F.col(c)) for c in ("best_test_id", "best_time", "worst_test_id", "worst_time", "speedup")]),
        reducers.select(F.concat(F.lit("mean_time_reducers_"), F.col("num_reducers").cast("string")).alias("finding"), F.col("mean_time").alias("value")),
        impact.select(F.concat(F.lit("range_sec_"), F.col("factor")).alias("finding"), F.col("range_sec").alias("value")),
        impact.select(F.concat(F.lit("share_pct_"), F.col("factor")).alias("finding"), F.col("share_pct").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def performance_analysis(runs: DataFrame, root: str, stamp: str) -> DataFrame:
    """The whole sweep analysis: statistics, pivots and rankings written as CSV
    tables under ``<root>/analysis``, the run log saved as CSV and JSON snapshots
    with the sweep report, and the findings returned."""
    from tessera.sources.runs_io import write_report, write_snapshot

    base = root.rstrip("/")
    tables = {
        "stats_by_data_size": factor_stats(runs, "data_size"),
        "stats_by_block_size": factor_stats(runs, "block_size"),
        "stats_by_mappers": factor_stats(runs, "num_mappers"),
        "stats_by_reducers": factor_stats(runs, "num_reducers"),
        "pivot": run_pivot(runs),
        "pivot_detail": run_pivot_detail(runs),
        "interaction_means": run_interaction_means(runs),
        "size_by_reducers": run_interaction_means(runs, "data_size", "num_reducers"),
        "fastest": extreme_runs(runs),
        "slowest": extreme_runs(runs, slowest=True),
        "best_per_data_size": run_best_per_group(runs),
        "factor_impact": run_factor_impact(runs),
        "distribution": run_distribution(runs),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").option("header", True).csv(f"{base}/analysis/{name}")
    write_snapshot(runs, base, stamp, "csv")
    write_report(runs, base, stamp)
    return performance_findings(runs)


def _stamp() -> str:
    from datetime import datetime, timezone

    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


def _out(spark: SparkSession, name: str) -> str:
    from tessera.session import run_dir

    return run_dir(spark, name)


def run_results_snapshot_csv_job(spark, root):
    from tessera.sources.runs_io import write_snapshot

    return write_snapshot(_runs(spark, root), _out(spark, "run_snapshots_csv"), _stamp(), "csv")


def run_results_snapshot_json_job(spark, root):
    from tessera.sources.runs_io import write_snapshot

    return write_snapshot(_runs(spark, root), _out(spark, "run_snapshots_json"), _stamp(), "json")


def run_report_json_job(spark, root):
    from tessera.sources.runs_io import write_report

    return write_report(_runs(spark, root), _out(spark, "run_report"), _stamp())


def run_script_layout_export_job(spark, root):
    return export_script_layout(
        _runs(spark, root), read_table(spark, root, "job_logs"), read_table(spark, root, "data_files"),
        _out(spark, "run_script_export"), _stamp(),
    )


def knn_performance_analysis_job(spark, root):
    return performance_analysis(_runs(spark, root), _out(spark, "run_analysis"), _stamp())
