import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.plans import knn as K
from tessera.plans import knn_sql as S
from tessera.sources.points import InvalidLineError, read_points, read_query_points, rejected_lines
from tests.compare import assert_same, duck, rows_of

DUCKDB_CHECKS = [
    ("knn_points_load", S.KNN_POINTS_LOAD, False),
    ("knn_rejected_lines", S.KNN_REJECTED_LINES, False),
    ("knn_query_points_load", S.KNN_QUERY_POINTS_LOAD, False),
    ("knn_distances", S.KNN_DISTANCES, False),
    ("knn_neighbors", S.KNN_NEIGHBORS, True),
    ("knn_votes", S.KNN_VOTES, False),
    ("knn_classify", S.KNN_CLASSIFY, False),
    ("knn_classify_batch", S.KNN_CLASSIFY_BATCH, False),
    ("knn_label_balance", S.KNN_LABEL_BALANCE, False),
    ("knn_classify_batch_distinct", S.KNN_CLASSIFY_BATCH_DISTINCT, False),
    ("knn_rejected_query_lines", S.KNN_REJECTED_QUERY_LINES, False),
]


@pytest.mark.parametrize("name, sql, ordered", DUCKDB_CHECKS, ids=[o[0] for o in DUCKDB_CHECKS])
def test_matches_duckdb(spark, root, name, sql, ordered):
    assert_same(rows_of(getattr(K, f"{name}_job")(spark, root)), duck(root, sql), ordered)


def test_distinct_matches_duckdb(spark, root):
    pts = K._points(spark, root)
    assert_same(rows_of(K.knn_classify_distinct(pts)), duck(root, S.KNN_CLASSIFY_DISTINCT))


def test_holdout_matches_duckdb(spark, sf001):
    assert_same(rows_of(K.knn_holdout_accuracy_job(spark, sf001)), duck(sf001, S.KNN_HOLDOUT_ACCURACY))


def points_of(spark, items):
    """(point_id, distance along one axis, label); distances are the squares."""
    data = [(i, [float(x), 0.0, 0.0, 0.0, 0.0, 0.0], lab) for i, x, lab in items]
    return spark.createDataFrame(data, "point_id long, features array<double>, label string")


ORIGIN = [0.0] * 6


def test_textbook_and_distinct_rules(spark):
    # (distance, label) in id order: (1,a), (1,a), (1,b), (4,b), (9,c)
    pts = points_of(spark, [(1, 1, "a"), (2, 1, "a"), (3, 1, "b"), (4, 2, "b"), (5, 3, "c")])
    assert rows_of(K.knn_classify(pts, ORIGIN, 3)) == [("a",)]
    assert rows_of(K.knn_classify_distinct(pts, ORIGIN, 3)) == [("b",)]


def test_vote_tie_goes_to_smallest_label(spark):
    pts = points_of(spark, [(1, 1, "b"), (2, 2, "a")])
    assert rows_of(K.knn_classify(pts, ORIGIN, 2)) == [("a",)]


def test_more_k_than_points_and_no_points(spark):
    pts = points_of(spark, [(1, 1, "b"), (2, 2, "b"), (3, 3, "a")])
    assert rows_of(K.knn_classify(pts, ORIGIN, 10)) == [("b",)]
    assert sorted(rows_of(K.knn_votes(pts, ORIGIN, 10))) == [("a", 1), ("b", 2)]
    empty = points_of(spark, [])
    assert rows_of(K.knn_classify(empty, ORIGIN, 3)) == []
    assert rows_of(K.knn_classify_distinct(empty, ORIGIN, 3)) == []


def test_k_below_one_is_an_error(spark):
    pts = points_of(spark, [(1, 1, "b")])
    with pytest.raises(ValueError):
        K.knn_classify(pts, ORIGIN, 0)


def test_distinct_rule_with_heavy_ties(spark):
    # Made-up points: 600 at one distance.
    items = [(i, 1, "z" if i % 2 else "y") for i in range(600)] + [(1000, 2, "x"), (1001, 3, "x")]
    pts = points_of(spark, items)
    # distance 1 keeps the label of the largest id (599 -> 'z'); then x, x
    assert rows_of(K.knn_classify_distinct(pts, ORIGIN, 3)) == [("x",)]


def lines_of(spark, texts):
    return spark.createDataFrame([(i, "f.csv", t) for i, t in enumerate(texts)], "line_id long, file string, line string")


TRAINING = [
    "feature_0,feature_1,feature_2,feature_3,feature_4,feature_5,label",
    "1,2,3,4,5,6,a",
    "",
    "   ",
    "feature_0,feature_1,feature_2,feature_3,feature_4,feature_5,label",
    "1,,2,3,4,5,6,b",
    " 1 , 2 , 3 , 4 , 5 , 6 , 1.0 ",
    "1,2,3,4,5,c",
    "1,2,n/a,4,5,6,d",
    " feature_0,feature_1,feature_2,feature_3,feature_4,feature_5,label",
    "1,2,3,4,5,6",
    "1,2,3,4,5,6,e,2024-06-01",
]


def test_point_parsing(spark):
    pts = sorted(rows_of(read_points(lines_of(spark, TRAINING))))
    assert pts == [
        (1, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "a"),
        (5, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "b"),
        (6, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "1.0"),
        (11, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "e"),
    ]
    rejected = sorted((r["line_id"], r["reason"]) for r in rejected_lines(lines_of(spark, TRAINING)).collect())
    assert rejected == [(7, "bad_number"), (8, "bad_number"), (9, "bad_number"), (10, "missing_field")]


def test_strict_mode_raises(spark):
    with pytest.raises(InvalidLineError):
        read_points(lines_of(spark, TRAINING), strict=True)
    assert read_points(lines_of(spark, TRAINING[:3]), strict=True).count() == 1


def test_query_parsing(spark):
    qs = spark.createDataFrame(
        [(0, "3,1,2,3,4,5,6"), (1, "0,1,2,3,4,5,6"), (2, "3,1,2,3,4,5"), (3, " 5 , 1,2,3,4,5,6,extra"), (4, "x,1,2,3,4,5,6")],
        "query_id long, line string",
    )
    got = sorted(rows_of(read_query_points(qs)))
    assert got == [(0, 3, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]), (3, 5, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])]


def test_batch_equals_single_queries(spark):
    from tessera.tables import read_table
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pts = K._points(spark, root)
    queries = read_query_points(read_table(spark, root, "query_lines"))
    batch = dict(rows_of(K.knn_classify_batch(pts, queries)))
    for q in queries.collect():
        single = rows_of(K.knn_classify(pts, list(q["features"]), q["k"]))
        assert batch[q["query_id"]] == single[0][0]


def test_prediction_write_round_trip(spark, sf001, tmp_path):
    pts, qs = K._points(spark, sf001), K._queries(spark, sf001)
    predictions = K.knn_classify_batch(pts, qs)
    out = str(tmp_path / "predictions")
    back = K.write_predictions(predictions, out)
    assert sorted(rows_of(back)) == sorted(rows_of(predictions))
    import os

    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert sorted(rows_of(K.write_predictions(predictions, out))) == sorted(rows_of(predictions))


def test_approximate_agrees_with_exact_on_held_out_points(spark, sf001):
    pts = K._points(spark, sf001)
    test = pts.where(F.col("point_id") % 20 == 0)
    train = pts.where(F.col("point_id") % 20 != 0)
    queries = test.select(F.col("point_id").alias("query_id"), F.lit(5).alias("k"), "features")
    exact = dict(rows_of(K.knn_classify_batch(train, queries)))
    approx = dict(rows_of(K.knn_classify_approximate(train, queries)))
    assert approx.keys() == exact.keys()
    agree = sum(approx[q] == exact[q] for q in exact) / len(exact)
    assert agree >= 0.95


def test_batch_distinct_equals_single_distinct(spark):
    import os

    from tessera.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pts = K._points(spark, root)
    queries = read_query_points(read_table(spark, root, "query_lines"))
    batch = dict(rows_of(K.knn_classify_batch_distinct(pts, queries)))
    for q in queries.collect():
        single = rows_of(K.knn_classify_distinct(pts, list(q["features"]), q["k"]))
        assert batch[q["query_id"]] == single[0][0]


def test_batch_distinct_with_many_ties(spark, sf001):
    # Made-up coarse points: features rounded to whole numbers, so distances tie often.
    pts = K._points(spark, sf001).select(
        "point_id", F.transform("features", lambda x: F.floor(x).cast("double")).alias("features"), "label"
    )
    queries = spark.createDataFrame(
        [(1, 3, [0.0] * 6), (2, 5, [1.0, -1.0, 0.0, 2.0, 0.0, 1.0]), (3, 1, [3.0, 3.0, 0.0, 0.0, 3.0, 0.0])],
        "query_id long, k int, features array<double>",
    )
    batch = dict(rows_of(K.knn_classify_batch_distinct(pts, queries)))
    for q in queries.collect():
        assert batch[q["query_id"]] == rows_of(K.knn_classify_distinct(pts, list(q["features"]), q["k"]))[0][0]


def test_loaders_write_quarantine(spark, tmp_path):
    from tessera.sources.points import load_points, load_query_points

    pts = load_points(lines_of(spark, TRAINING), str(tmp_path / "bad_points"))
    assert pts.count() == 4
    bad = sorted((r["line_id"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "bad_points")).collect())
    assert bad == [(7, "bad_number"), (8, "bad_number"), (9, "bad_number"), (10, "missing_field")]
    qs = spark.createDataFrame([(0, "3,1,2,3,4,5,6"), (1, "0,1,2,3,4,5,6")], "query_id long, line string")
    assert [r["query_id"] for r in load_query_points(qs, str(tmp_path / "bad_queries")).collect()] == [0]
    assert [r["query_id"] for r in spark.read.parquet(str(tmp_path / "bad_queries")).collect()] == [1]


def test_rejected_query_lines(spark):
    from tessera.sources.points import rejected_query_lines

    qs = spark.createDataFrame(
        [(0, "3,1,2,3,4,5,6"), (1, "0,1,2,3,4,5,6"), (2, "3,1,2,3,4,5"), (3, "x,1,2,3,4,5,6"), (4, "-2,1,2,3,4,5,6")],
        "query_id long, line string",
    )
    assert sorted(r["query_id"] for r in rejected_query_lines(qs).collect()) == [1, 2, 3, 4]


def test_k_beyond_an_int_is_rejected(spark):
    from tessera.sources.points import rejected_query_lines

    lines = [(1, "2147483647,1,2,3,4,5,6"), (2, "2147483648,1,2,3,4,5,6"), (3, None)]
    queries = spark.createDataFrame(lines, "query_id int, line string")
    assert [row.query_id for row in read_query_points(queries).collect()] == [1]
    assert [row.query_id for row in rejected_query_lines(queries).collect()] == [2, 3]
