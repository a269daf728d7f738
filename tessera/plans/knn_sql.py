"""DuckDB statements that state what the k-NN queries return, used by the tests
as an independent check. ``training_lines`` and ``query_lines`` are views."""

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_TOKENS = r"list_transform(list_filter(string_split(line, ','), lambda x: x <> ''), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))"


def _numbers_ok(lo: int, hi: int) -> str:
    return f"coalesce(list_bool_and(list_transform(tok[{lo}:{hi}], lambda x: regexp_full_match(x, '{_DEC}'))), true)"


_PARSED = f"""
t AS (SELECT line_id, file, line, {_TOKENS} AS tok FROM training_lines),
s AS (
  SELECT *, CASE WHEN starts_with(line, 'feature_0') OR regexp_full_match(line, '\\s*') THEN 'skip'
                 WHEN NOT {_numbers_ok(1, 6)} THEN 'bad_number'
                 WHEN len(tok) < 7 THEN 'missing_field' ELSE 'ok' END AS status
  FROM t),
points AS (
  SELECT line_id AS point_id, [CAST(tok[1] AS DOUBLE), CAST(tok[2] AS DOUBLE), CAST(tok[3] AS DOUBLE),
         CAST(tok[4] AS DOUBLE), CAST(tok[5] AS DOUBLE), CAST(tok[6] AS DOUBLE)] AS features, tok[7] AS label
  FROM s WHERE status = 'ok')
"""


def _dist(q: list[float], f: str = "features") -> str:
    terms = [f"({f}[{i + 1}] - CAST({v!r} AS DOUBLE)) * ({f}[{i + 1}] - CAST({v!r} AS DOUBLE))" for i, v in enumerate(q)]
    return " + ".join(terms)


_Q = [0.5, -1.2, 0.3, 0.1, 0.8, -0.5]

KNN_POINTS_LOAD = "WITH " + _PARSED + "SELECT point_id, features, label FROM points"

KNN_REJECTED_LINES = "WITH " + _PARSED + "SELECT line_id, file, line, status AS reason FROM s WHERE status IN ('bad_number', 'missing_field')"

KNN_QUERY_POINTS_LOAD = f"""
WITH t AS (SELECT query_id, {_TOKENS} AS tok FROM query_lines)
SELECT query_id, CAST(tok[1] AS INTEGER) AS k,
       [CAST(tok[2] AS DOUBLE), CAST(tok[3] AS DOUBLE), CAST(tok[4] AS DOUBLE), CAST(tok[5] AS DOUBLE),
        CAST(tok[6] AS DOUBLE), CAST(tok[7] AS DOUBLE)] AS features
FROM t
WHERE len(tok) >= 7 AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS INTEGER) >= 1
  AND {_numbers_ok(2, 7)}
"""

KNN_DISTANCES = "WITH " + _PARSED + f"SELECT point_id, label, {_dist(_Q)} AS distance FROM points"

KNN_NEIGHBORS = KNN_DISTANCES + " ORDER BY distance, point_id LIMIT 3"

KNN_VOTES = f"SELECT label, count(*) AS votes FROM ({KNN_NEIGHBORS}) GROUP BY label"

KNN_CLASSIFY = f"SELECT label AS prediction FROM ({KNN_VOTES}) ORDER BY votes DESC, label LIMIT 1"

KNN_CLASSIFY_DISTINCT = (
    "WITH "
    + _PARSED
    + f""",
d AS (SELECT point_id, label, {_dist(_Q)} AS distance FROM points),
kept AS (SELECT distance, arg_max(label, point_id) AS label FROM d GROUP BY distance ORDER BY distance LIMIT 3),
v AS (SELECT label, count(*) AS votes FROM kept GROUP BY label)
SELECT label AS prediction FROM v ORDER BY votes DESC, label LIMIT 1
"""
)

_BATCH = (
    "WITH "
    + _PARSED
    + f""",
qt AS (SELECT query_id, {_TOKENS} AS tok FROM query_lines),
q AS (
  SELECT query_id, CAST(tok[1] AS INTEGER) AS k,
         [CAST(tok[2] AS DOUBLE), CAST(tok[3] AS DOUBLE), CAST(tok[4] AS DOUBLE), CAST(tok[5] AS DOUBLE),
          CAST(tok[6] AS DOUBLE), CAST(tok[7] AS DOUBLE)] AS qf
  FROM qt WHERE len(tok) >= 7 AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS INTEGER) >= 1
    AND {_numbers_ok(2, 7)}),
pairs AS (
  SELECT q.query_id, q.k, p.point_id, p.label,
         {" + ".join(f"(p.features[{i}] - q.qf[{i}]) * (p.features[{i}] - q.qf[{i}])" for i in range(1, 7))} AS distance
  FROM q, points p),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, point_id) AS rn FROM pairs),
v AS (SELECT query_id, label, count(*) AS votes FROM r WHERE rn <= k GROUP BY query_id, label)
"""
)

KNN_CLASSIFY_BATCH = (
    _BATCH
    + """
SELECT query_id, label AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) AS w FROM v) WHERE w = 1
"""
)

KNN_PREDICTION_WRITE = KNN_CLASSIFY_BATCH

KNN_HOLDOUT_ACCURACY = (
    "WITH "
    + _PARSED
    + f""",
test AS (SELECT * FROM points WHERE point_id % 10 = 0),
train AS (SELECT * FROM points WHERE point_id % 10 <> 0),
pairs AS (
  SELECT t.point_id AS query_id, t.label AS truth, r.point_id, r.label,
         {" + ".join(f"(r.features[{i}] - t.features[{i}]) * (r.features[{i}] - t.features[{i}])" for i in range(1, 7))} AS distance
  FROM test t, train r),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, point_id) AS rn FROM pairs),
ks AS (SELECT unnest([1, 3, 5, 7]) AS k),
v AS (SELECT k, query_id, truth, label, count(*) AS votes FROM ranked, ks WHERE rn <= k GROUP BY k, query_id, truth, label),
w AS (SELECT *, row_number() OVER (PARTITION BY k, query_id ORDER BY votes DESC, label) AS pick FROM v),
c AS (SELECT k, count(*) FILTER (WHERE label = truth) AS correct FROM w WHERE pick = 1 GROUP BY k)
SELECT CAST(ks.k AS INTEGER) AS k, (SELECT count(*) FROM test) AS test_points, CAST(coalesce(c.correct, 0) AS BIGINT) AS correct,
       CASE WHEN (SELECT count(*) FROM test) = 0 THEN NULL
            ELSE coalesce(c.correct, 0) * 1.0 / (SELECT count(*) FROM test) END AS accuracy
FROM ks LEFT JOIN c ON ks.k = c.k
"""
)

KNN_LABEL_BALANCE = (
    "WITH "
    + _PARSED
    + "SELECT label, count(*) AS points, count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM points GROUP BY label"
)

KNN_CLASSIFY_BATCH_DISTINCT = (
    _BATCH.split("r AS (SELECT")[0]
    + """r0 AS (SELECT query_id, k, distance, arg_max(label, point_id) AS label FROM pairs GROUP BY query_id, k, distance),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance) AS rn FROM r0),
v AS (SELECT query_id, label, count(*) AS votes FROM r WHERE rn <= k GROUP BY query_id, label)
SELECT query_id, label AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) AS w FROM v) WHERE w = 1
"""
)

KNN_REJECTED_QUERY_LINES = f"""
WITH t AS (SELECT query_id, line, {_TOKENS} AS tok FROM query_lines)
SELECT query_id, line FROM t
WHERE NOT coalesce(len(tok) >= 7 AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS INTEGER) >= 1
                   AND {_numbers_ok(2, 7)}, false)
"""

KNN_SUSPECT_LABELS = (
    "WITH "
    + _PARSED
    + f""",
ranked AS (
  SELECT a.point_id, a.label, b.label AS other,
         row_number() OVER (PARTITION BY a.point_id ORDER BY
           {" + ".join(f"(b.features[{i}] - a.features[{i}]) * (b.features[{i}] - a.features[{i}])" for i in range(1, 7))},
           b.point_id) AS rn
  FROM points a JOIN points b ON a.point_id <> b.point_id),
v AS (SELECT point_id, label, other, count(*) AS votes FROM ranked WHERE rn <= 3 GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY votes DESC, other) AS pick FROM v)
SELECT point_id, label, other AS prediction,
       coalesce((SELECT votes FROM v WHERE v.point_id = w.point_id AND v.other = w.label), 0) AS agreeing
FROM w WHERE pick = 1 AND other <> label
"""
)
