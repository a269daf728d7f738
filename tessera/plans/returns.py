"""The risk that a discharged patient soon comes back.

A logistic regression learns it from the discharges of earlier years. Its features are what
was known at the discharge: how often the patient had come in the days and months before it,
and what kind of stay it was. Nothing that happens later can change a risk."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import epoch_seconds
from tessera.operators.ordering import counts_until
from tessera.tables import read_table, stored

DAY = 86400
#: Visits are counted over so many days before the discharge.
LOOK_BACK = (7, 30, 90, 365)


def discharges(encounters: DataFrame, days: int = 30) -> DataFrame:
    """``encounter_id, stopped, returned`` and the features of every discharge.

    Identical rows count once. A discharge is an encounter whose start and stop parse and are
    in order. ``returned`` tells whether the same patient starts another encounter from 0 to
    ``days`` days after it; a missing patient never returns. ``visits_<n>`` counts the
    patient's encounters that started in the ``n`` days up to the discharge."""
    rows = encounters.select("id", "patient", "encounterclass", "start_time", "stop_time").distinct()
    rows = rows.select(
        F.col("id").alias("encounter_id"), "patient", "encounterclass",
        epoch_seconds("start_time").alias("at"), epoch_seconds("stop_time").alias("stopped"),
    ).where("at is not null")
    rows = stored(rows, "discharges")
    stays = rows.where("stopped >= at").withColumnRenamed("at", "started")

    # the visits of a span of time are those up to its end without those before it
    looks = {"before": -1, "now": 0, "later": days * DAY} | {f"back_{n}": -n * DAY for n in LOOK_BACK}
    look = F.explode(F.map_from_arrays(F.array(*map(F.lit, looks)), F.array(*map(F.lit, looks.values()))))
    moments = stays.select("encounter_id", "patient", "stopped", look.alias("look", "shift"))
    moments = moments.select("encounter_id", "patient", "look", (F.col("stopped") + F.col("shift")).alias("at"))
    counted = counts_until(rows.where("patient is not null"), moments.where("patient is not null"), "patient", "at", "visits")
    visits = counted.groupBy("encounter_id").agg(*(F.max(F.when(F.col("look") == name, F.col("visits"))).alias(name) for name in looks))

    found = stays.join(visits, "encounter_id", "left").fillna(0, list(looks))
    itself = (F.col("started") == F.col("stopped")).cast("int")
    return found.select(
        "encounter_id",
        "stopped",
        (F.col("later") - F.col("before") - itself > 0).alias("returned"),
        F.concat(F.lit("kind "), F.coalesce(F.lower(F.trim("encounterclass")), F.lit(""))).alias("kind"),
        F.log1p((F.col("stopped") - F.col("started")) / 3600).alias("hours"),
        *(F.log1p(F.col("now") - F.col(f"back_{n}")).alias(f"visits_{n}") for n in LOOK_BACK),
    )


def return_risk(encounters: DataFrame, since: date = date(2022, 1, 1), days: int = 30) -> DataFrame:
    """``encounter_id, returned, risk`` for every discharge on or after ``since``.

    The model learns from the discharges whose ``days`` days were over before that date. If
    those all ended alike, or there are none, every risk is their share of returns, or 0."""
    cut = int(datetime(since.year, since.month, since.day, tzinfo=timezone.utc).timestamp())
    rows = stored(discharges(encounters, days), "discharge-features")
    known = rows.where(F.col("stopped") + days * DAY < cut).withColumn("label", F.col("returned").cast("double"))
    asked = rows.where(F.col("stopped") >= cut)
    share, either = known.agg(F.avg("label"), F.count_distinct("label")).first()
    if either < 2:
        return asked.select("encounter_id", "returned", F.lit(share or 0.0).alias("risk"))
    steps = [
        StringIndexer(inputCol="kind", outputCol="kind_number", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="kind_number", outputCol="kind_flags"),
        VectorAssembler(inputCols=["kind_flags", "hours", *(f"visits_{n}" for n in LOOK_BACK)], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=1e-4),
    ]
    scored = Pipeline(stages=steps).fit(known).transform(asked)
    return scored.select("encounter_id", "returned", vector_to_array("probability")[1].alias("risk"))


def return_risk_job(spark, root):
    return return_risk(read_table(spark, root, "encounters"))
