"""DuckDB statements that state what the run-log reports return, used by the
tests as an independent check. ``runs``, ``job_logs`` and ``data_files`` are views."""

_OK = "(SELECT DISTINCT * FROM runs WHERE success AND execution_time_sec IS NOT NULL)"


def _stats(factor: str) -> str:
    return f"""
SELECT {factor}, avg(execution_time_sec) AS mean_time, min(execution_time_sec) AS min_time,
       max(execution_time_sec) AS max_time, stddev_samp(execution_time_sec) AS std_time, count(*) AS runs
FROM {_OK} GROUP BY {factor}
"""


RUN_STATS_BY_DATA_SIZE = _stats("data_size")
RUN_STATS_BY_BLOCK_SIZE = _stats("block_size")
RUN_STATS_BY_MAPPERS = _stats("num_mappers")
RUN_STATS_BY_REDUCERS = _stats("num_reducers")

RUN_FACTOR_LEVELS = """
SELECT DISTINCT factor, level FROM (
  SELECT 'data_size' AS factor, CAST(data_size AS VARCHAR) AS level FROM runs WHERE success
  UNION ALL SELECT 'block_size', block_size FROM runs WHERE success
  UNION ALL SELECT 'num_mappers', CAST(num_mappers AS VARCHAR) FROM runs WHERE success
  UNION ALL SELECT 'num_reducers', CAST(num_reducers AS VARCHAR) FROM runs WHERE success)
WHERE level IS NOT NULL
"""

RUN_OUTCOME_COUNTS = """
SELECT count(*) AS total_tests, count(*) FILTER (WHERE success) AS successful_tests,
       count(*) FILTER (WHERE NOT success) AS failed_tests
FROM (SELECT DISTINCT * FROM runs)
"""

RUN_PIVOT = f"""
SELECT num_mappers,
       avg(execution_time_sec) FILTER (WHERE num_reducers = 2) AS reducers_2,
       avg(execution_time_sec) FILTER (WHERE num_reducers = 4) AS reducers_4,
       avg(execution_time_sec) FILTER (WHERE num_reducers = 8) AS reducers_8
FROM {_OK} GROUP BY num_mappers
"""

RUN_PIVOT_DETAIL = (
    "SELECT data_size, block_size, "
    + ", ".join(
        f"avg(execution_time_sec) FILTER (WHERE num_mappers = {m} AND num_reducers = {r}) AS m{m}_r{r}"
        for m in (2, 4, 8)
        for r in (2, 4, 8)
    )
    + f" FROM {_OK} GROUP BY data_size, block_size"
)

RUN_INTERACTION_MEANS = f"""
SELECT num_mappers, num_reducers, avg(execution_time_sec) AS mean_time, count(*) AS runs
FROM {_OK} GROUP BY num_mappers, num_reducers
"""

RUN_FASTEST = f"""
SELECT CAST(row_number() OVER (ORDER BY execution_time_sec, test_id) AS INTEGER) AS rank, test_id, data_size, block_size,
       num_mappers, num_reducers, execution_time_sec
FROM {_OK} ORDER BY execution_time_sec, test_id LIMIT 10
"""

RUN_SLOWEST = f"""
SELECT CAST(row_number() OVER (ORDER BY execution_time_sec DESC, test_id) AS INTEGER) AS rank, test_id, data_size,
       block_size, num_mappers, num_reducers, execution_time_sec
FROM {_OK} ORDER BY execution_time_sec DESC, test_id LIMIT 10
"""

RUN_BEST_PER_GROUP = f"""
SELECT data_size, test_id, block_size, num_mappers, num_reducers, execution_time_sec FROM (
  SELECT *, row_number() OVER (PARTITION BY data_size ORDER BY execution_time_sec, test_id) AS rn FROM {_OK})
WHERE rn = 1
"""

RUN_SPEEDUP = f"""
WITH b AS (SELECT test_id, execution_time_sec AS t FROM {_OK} ORDER BY t, test_id LIMIT 1),
     w AS (SELECT test_id, execution_time_sec AS t FROM {_OK} ORDER BY t DESC, test_id LIMIT 1)
SELECT b.test_id AS best_test_id, b.t AS best_time, w.test_id AS worst_test_id, w.t AS worst_time,
       CASE WHEN b.t = 0 THEN NULL ELSE w.t / b.t END AS speedup
FROM b, w
"""

RUN_FACTOR_IMPACT = f"""
WITH m AS (
  SELECT 'num_reducers' AS factor, avg(execution_time_sec) AS m FROM {_OK} GROUP BY num_reducers
  UNION ALL SELECT 'num_mappers', avg(execution_time_sec) FROM {_OK} GROUP BY num_mappers
  UNION ALL SELECT 'block_size', avg(execution_time_sec) FROM {_OK} GROUP BY block_size
  UNION ALL SELECT 'data_size', avg(execution_time_sec) FROM {_OK} GROUP BY data_size),
r AS (SELECT factor, max(m) - min(m) AS range_sec FROM m GROUP BY factor)
SELECT factor, range_sec,
       CASE WHEN sum(range_sec) OVER () = 0 THEN NULL ELSE range_sec * 100.0 / sum(range_sec) OVER () END AS share_pct
FROM r
"""

RUN_DISTRIBUTION = f"""
WITH q AS (
  SELECT num_reducers, quantile_cont(execution_time_sec, 0.25) AS q1, quantile_cont(execution_time_sec, 0.5) AS median,
         quantile_cont(execution_time_sec, 0.75) AS q3, count(*) AS runs
  FROM {_OK} GROUP BY num_reducers),
l AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.num_reducers, l.q1, l.median, l.q3,
       min(r.execution_time_sec) FILTER (WHERE r.execution_time_sec >= l.lo) AS lower_whisker,
       max(r.execution_time_sec) FILTER (WHERE r.execution_time_sec <= l.hi) AS upper_whisker,
       count(*) FILTER (WHERE r.execution_time_sec < l.lo OR r.execution_time_sec > l.hi) AS outliers, l.runs
FROM l JOIN {_OK} r ON r.num_reducers = l.num_reducers
GROUP BY l.num_reducers, l.q1, l.median, l.q3, l.runs
"""

RUN_THROUGHPUT = """
WITH r AS (SELECT DISTINCT * FROM runs),
j AS (
  SELECT r.*, CASE WHEN regexp_matches(regexp_extract(r.data_file, '_([^_]*)\\.csv$', 1), '^[0-9]+$')
                   THEN TRY_CAST(regexp_extract(r.data_file, '_([^_]*)\\.csv$', 1) AS BIGINT) END AS records,
         coalesce(d.file_size, 0) AS fsize
  FROM r LEFT JOIN data_files d ON r.data_file = d.data_file)
SELECT test_id, data_file, records, fsize AS file_size,
       CASE WHEN success AND execution_time_sec > 0 THEN records / execution_time_sec END AS records_per_sec,
       CASE WHEN success AND execution_time_sec > 0 THEN fsize / 1048576.0 / execution_time_sec END AS mb_per_sec,
       CASE WHEN execution_time_sec IS NULL THEN NULL
            WHEN execution_time_sec < 60 THEN printf('%.2fs', execution_time_sec)
            ELSE printf('%dm %.2fs', CAST(floor(execution_time_sec / 60) AS BIGINT),
                        execution_time_sec - floor(execution_time_sec / 60) * 60) END AS time_label,
       CASE WHEN fsize < 1024 THEN printf('%dB', fsize)
            WHEN fsize < 1048576 THEN printf('%.2fKB', fsize / 1024.0)
            ELSE printf('%.2fMB', fsize / 1048576.0) END AS size_label
FROM j
"""


def _first(name: str) -> str:
    return f"coalesce(TRY_CAST(regexp_extract(log, '{name}=(\\d+)', 1) AS BIGINT), 0)"


def _last(marker: str) -> str:
    line = f"list_filter(string_split(log, chr(10)), lambda l: contains(l, '{marker}'))[-1]"
    return f"coalesce(TRY_CAST(regexp_extract({line}, '=\\s*(\\d+)', 1) AS BIGINT), 0)"


_COUNTERS = f"""
SELECT run_id, success, {_first('Launched map tasks')} AS map_tasks, {_first('Launched reduce tasks')} AS reduce_tasks,
       {_first('Bytes Read')} AS bytes_read, {_first('Bytes Written')} AS bytes_written,
       {_last('Total time spent by all maps')} AS map_time_ms, {_last('Total time spent by all reduces')} AS reduce_time_ms,
       CASE WHEN success THEN '' ELSE right(log, 500) END AS error_tail
FROM (SELECT DISTINCT * FROM job_logs)
"""

RUN_LOG_COUNTERS = _COUNTERS

RUN_COUNTERS_ENRICHED = f"""
WITH c AS ({_COUNTERS}), r AS (SELECT DISTINCT * FROM runs)
SELECT r.test_id, r.success, r.execution_time_sec, c.map_tasks, c.reduce_tasks, c.bytes_read, c.bytes_written,
       c.map_time_ms AS log_map_time_ms, c.reduce_time_ms AS log_reduce_time_ms,
       CASE WHEN r.map_time_ms > 0 THEN r.map_time_ms ELSE coalesce(c.map_time_ms, 0) END AS map_time_ms,
       CASE WHEN r.reduce_time_ms > 0 THEN r.reduce_time_ms ELSE coalesce(c.reduce_time_ms, 0) END AS reduce_time_ms
FROM r LEFT JOIN c ON r.test_id = c.run_id
"""

RUN_FAILURE_SUMMARY = """
WITH r AS (SELECT DISTINCT * FROM runs),
s AS (SELECT data_size, block_size, num_mappers, num_reducers, count(*) FILTER (WHERE NOT success) AS failed,
             count(*) AS runs FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE NOT success) > 0),
l AS (SELECT data_size, block_size, num_mappers, num_reducers, trim(split_part(error, chr(10), 1)) AS line, count(*) AS n
      FROM r WHERE NOT success GROUP BY ALL),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_size, block_size, num_mappers, num_reducers
                                                  ORDER BY n DESC, line ASC NULLS LAST) AS rn FROM l) WHERE rn = 1)
SELECT s.data_size, s.block_size, s.num_mappers, s.num_reducers, s.failed, s.runs, t.line AS top_error
FROM s LEFT JOIN t USING (data_size, block_size, num_mappers, num_reducers)
"""

RUN_GRID_COVERAGE = """
WITH r AS (SELECT DISTINCT * FROM runs),
g AS (SELECT * FROM (SELECT DISTINCT data_size FROM r), (SELECT DISTINCT block_size FROM r),
                    (SELECT DISTINCT num_mappers FROM r), (SELECT DISTINCT num_reducers FROM r)),
c AS (SELECT data_size, block_size, num_mappers, num_reducers, count(*) AS runs, count(*) FILTER (WHERE success) AS successful,
             avg(execution_time_sec) FILTER (WHERE success) AS mean_time FROM r GROUP BY ALL)
SELECT g.data_size, g.block_size, g.num_mappers, g.num_reducers, coalesce(c.runs, 0) AS runs,
       coalesce(c.successful, 0) AS successful, c.mean_time
FROM g LEFT JOIN c USING (data_size, block_size, num_mappers, num_reducers)
"""
