"""Exact k-nearest-neighbour classification over labelled points.

Points come from raw training lines (see ``tessera.sources.points``); distances
are squared Euclidean, ties in distance go to the smaller point_id, and a vote
tie goes to the smallest label by code point. One query uses Spark's per-task
top-n; many queries use the partitioned join in ``tessera.operators.nearest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distance import squared_distance
from tessera.operators import majority_vote, top_n
from tessera.operators.nearest import nearest_candidates, nearest_neighbours
from tessera.sources.points import parse_params, read_points, read_query_points
from tessera.tables import read_table, stored

DEFAULT_QUERY = [0.5, -1.2, 0.3, 0.1, 0.8, -0.5]
DEFAULT_K = 3
# The classifier's parameter line: K, then the six query features.
DEFAULT_PARAMS = "3,0.5,-1.2,0.3,0.1,0.8,-0.5"


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def knn_distances(points: DataFrame, query: list[float] = DEFAULT_QUERY) -> DataFrame:
    """Squared distance from every point to the query."""
    return points.select("point_id", "label", squared_distance("features", query).alias("distance"))


def knn_neighbors(points: DataFrame, query: list[float] = DEFAULT_QUERY, k: int = DEFAULT_K) -> DataFrame:
    """The k nearest points, by distance then point_id. Each task keeps its own k
    best rows and only those are merged (TakeOrderedAndProject)."""
    _check_k(k)
    return top_n(knn_distances(points, query), [F.asc("distance"), F.asc("point_id")], k)


def knn_votes(points: DataFrame, query: list[float] = DEFAULT_QUERY, k: int = DEFAULT_K) -> DataFrame:
    """Label counts among the k nearest points."""
    return knn_neighbors(points, query, k).groupBy("label").agg(F.count(F.lit(1)).alias("votes"))


def knn_classify(points: DataFrame, query: list[float] = DEFAULT_QUERY, k: int = DEFAULT_K) -> DataFrame:
    """Majority label of the k nearest points; zero rows when there are no points."""
    return majority_vote(knn_neighbors(points, query, k), [], "label").where(F.col("prediction").isNotNull())


def knn_classify_distinct(points: DataFrame, query: list[float] = DEFAULT_QUERY, k: int = DEFAULT_K) -> DataFrame:
    """Vote over the k smallest distinct distances, one label per distance: that of
    the point with the largest point_id at that distance (a later line overwrites
    an earlier one). Equals ``knn_classify`` when no distances tie.

    Each task hands on its own k smallest distinct distances only."""
    _check_k(k)
    candidates = nearest_candidates(points, query, k, distinct=True)
    kept = candidates.groupBy("distance").agg(F.max_by("label", "point_id").alias("label"))
    nearest = top_n(kept, [F.asc("distance")], k)
    return majority_vote(nearest, [], "label").where(F.col("prediction").isNotNull())


def knn_classify_batch(points: DataFrame, queries: DataFrame, dim: int = 6) -> DataFrame:
    """A label for every query (``query_id, k, features``), each with its own k."""
    neighbours = nearest_neighbours(points, queries, dim)
    return majority_vote(neighbours, ["query_id"], "label")


def knn_classify_batch_distinct(points: DataFrame, queries: DataFrame, dim: int = 6) -> DataFrame:
    """The distinct-distance rule of ``knn_classify_distinct`` for every query with
    its own k: a vote over its k smallest distinct distances, one label per
    distance (that of the largest point_id there)."""
    neighbours = nearest_neighbours(points, queries, dim, distinct=True)
    return majority_vote(neighbours, ["query_id"], "label")


def knn_holdout_accuracy(points: DataFrame, ks: tuple[int, ...] = (1, 3, 5, 7), every: int = 10, dim: int = 6) -> DataFrame:
    """Accuracy for each k when every ``every``-th point (point_id divisible by it)
    is held out and classified against all other points."""
    for k in ks:
        _check_k(k)
    test = points.where(F.col("point_id") % every == 0)
    train = points.where(F.col("point_id") % every != 0)
    queries = test.select(F.col("point_id").alias("query_id"), F.lit(max(ks)).alias("k"), "features")
    neighbours = nearest_neighbours(train, queries, dim)
    spark = points.sparkSession
    k_values = spark.createDataFrame([(k,) for k in ks], "k int")
    per_k = neighbours.join(F.broadcast(k_values).withColumnRenamed("k", "kk"), F.col("rank") <= F.col("kk"))
    predicted = majority_vote(per_k, ["kk", "query_id"], "label")
    truth = test.select(F.col("point_id").alias("query_id"), F.col("label").alias("truth"))
    scored = predicted.join(truth, "query_id")
    n_test = test.count()
    counts = scored.groupBy("kk").agg(F.count_if(F.col("prediction") == F.col("truth")).alias("correct"))
    out = k_values.join(counts, k_values.k == counts.kk, "left").select(
        F.col("k"),
        F.lit(n_test).cast("bigint").alias("test_points"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
    )
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_points")))


def write_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Write ``query_id,prediction`` text lines to ``path`` (replacing earlier output;
    Spark adds the ``_SUCCESS`` marker once every file is complete) and return the
    folder read back."""
    lines = predictions.select(F.concat_ws(",", F.col("query_id").cast("string"), "prediction").alias("value"))
    lines.write.mode("overwrite").text(path)
    back = predictions.sparkSession.read.text(path)
    return back.select(
        F.split_part("value", F.lit(","), F.lit(1)).cast("bigint").alias("query_id"),
        F.substring_index(F.expr("substr(value, instr(value, ',') + 1)"), "\n", 1).alias("prediction"),
    )


def classify_distinct_to_folder(points: DataFrame, params_line: str, out_dir: str) -> DataFrame:
    """The original classifier job: K and the query from a parameter line, the
    distinct-distance vote, the label written as one text line with a success
    marker. Returns the label read back."""
    k, query = parse_params(params_line)
    label = knn_classify_distinct(points, query, k)
    label.coalesce(1).write.mode("overwrite").text(out_dir)
    return points.sparkSession.read.text(out_dir).select(F.col("value").alias("prediction"))


def read_params_line(spark: SparkSession, path: str) -> str:
    """First line of a parameter file."""
    return spark.read.text(path).limit(1).collect()[0][0]


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_points(read_table(spark, root, "training_lines"))


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return read_query_points(read_table(spark, root, "query_lines"))


def knn_distances_job(spark, root):
    return knn_distances(_points(spark, root))


def knn_neighbors_job(spark, root):
    return knn_neighbors(_points(spark, root))


def knn_votes_job(spark, root):
    return knn_votes(_points(spark, root))


def knn_classify_job(spark, root):
    return knn_classify(_points(spark, root))


def knn_classify_batch_job(spark, root):
    return knn_classify_batch(_points(spark, root), _queries(spark, root))


def knn_classify_batch_distinct_job(spark, root):
    return knn_classify_batch_distinct(_points(spark, root), _queries(spark, root))


def knn_holdout_accuracy_job(spark, root):
    return knn_holdout_accuracy(_points(spark, root))


def knn_points_load_job(spark, root):
    from tessera.session import run_dir
    from tessera.sources.points import load_points

    return load_points(read_table(spark, root, "training_lines"), run_dir(spark, "knn_rejected_points"))


def knn_query_points_load_job(spark, root):
    from tessera.session import run_dir
    from tessera.sources.points import load_query_points

    return load_query_points(read_table(spark, root, "query_lines"), run_dir(spark, "knn_rejected_queries"))


def knn_rejected_query_lines_job(spark, root):
    from tessera.sources.points import rejected_query_lines

    return rejected_query_lines(read_table(spark, root, "query_lines"))


def knn_rejected_lines_job(spark, root):
    from tessera.sources.points import rejected_lines

    return rejected_lines(read_table(spark, root, "training_lines"))


def knn_classify_approximate(points: DataFrame, queries: DataFrame, dim: int = 6, **lsh) -> DataFrame:
    """A label for every query from approximate neighbours: only points sharing a
    random-projection bucket with the query are compared. Queries with fewer than
    k candidates are classified exactly instead, so every valid query gets a label."""
    from tessera.operators.lsh import approximate_neighbours

    near = stored(approximate_neighbours(points, queries, dim, **lsh), "approximate-neighbours")
    voted = majority_vote(near, ["query_id"], "label")
    found = near.groupBy("query_id").agg(F.max("rank").alias("found"))
    short = queries.join(found, "query_id", "left").where(F.coalesce("found", F.lit(0)) < F.col("k")).select(
        "query_id", "k", "features"
    )
    complete = voted.join(short.select("query_id"), "query_id", "left_anti")
    exact = majority_vote(nearest_neighbours(points, short, dim), ["query_id"], "label")
    return complete.unionByName(exact)


def knn_label_balance(points: DataFrame) -> DataFrame:
    """Valid training points per label text and each label's percentage of all,
    to check class skew before classifying."""
    from pyspark.sql import Window

    counts = points.groupBy("label").agg(F.count(F.lit(1)).alias("points"))
    return counts.withColumn("pct", F.col("points") * 100.0 / F.sum("points").over(Window.partitionBy(F.lit(0))))


def knn_label_balance_job(spark, root):
    return knn_label_balance(_points(spark, root))


def knn_classify_approximate_job(spark, root):
    return knn_classify_approximate(_points(spark, root), _queries(spark, root))


def knn_prediction_write_job(spark, root):
    from tessera.session import run_dir

    predictions = knn_classify_batch(_points(spark, root), _queries(spark, root))
    return write_predictions(predictions, run_dir(spark, "knn_predictions"))


def knn_classify_distinct_job(spark, root):
    from tessera.session import run_dir

    return classify_distinct_to_folder(_points(spark, root), DEFAULT_PARAMS, run_dir(spark, "knn_label"))
