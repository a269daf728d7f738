"""Who is in care when: patients per organization and day, and the busiest moment of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import epoch_seconds
from tessera.operators.ordering import running_sum
from tessera.tables import read_table, stored

DAY = 86400


def organization_daily_census(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """``organization_id, organization_name, day, encounters, patients, peak``, one row per
    organization and UTC date with somebody in care.

    An encounter is in progress from its start up to, but not including, its stop, so one that
    ends at midnight doesn't count on the day then beginning. ``peak`` is the largest number in
    progress at the same moment of the day. Identical rows count once; encounters without a
    stop after their start, or without an organization, are left out.

    The peak comes from a running sum of arrivals and departures, to which every counted day
    adds a moment at midnight: there it holds those still in care from the day before."""
    rows = encounters.select("id", "organization", "patient", "start_time", "stop_time").where("organization is not null")
    stays = rows.distinct().select(
        F.col("organization").alias("organization_id"), "patient",
        epoch_seconds("start_time").alias("start"), epoch_seconds("stop_time").alias("stop"),
    ).where("stop > start")
    stays = stored(stays, "census-stays")

    days = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("stop") - 1) / DAY))).alias("day")
    keys = ["organization_id", "day"]
    per_patient = stays.select("organization_id", "patient", days).groupBy(*keys, "patient").agg(F.count("*").alias("stays"))
    daily = per_patient.groupBy(*keys).agg(F.sum("stays").alias("encounters"), F.count("patient").alias("patients"))
    daily = stored(daily, "census-days")

    moves = ((F.col("start"), 1), (F.col("stop"), -1))
    change = F.inline(F.array(*(F.struct(at.alias("at"), F.lit(by).alias("change")) for at, by in moves)))
    midnights = daily.select("organization_id", (F.col("day") * DAY).alias("at"), F.lit(0).alias("change"))
    moments = stays.select("organization_id", change).unionByName(midnights)
    moments = moments.groupBy("organization_id", "at").agg(F.sum("change").alias("change"))
    present = running_sum(moments, ["organization_id"], ["at"], "change", "present")
    peaks = present.groupBy("organization_id", F.floor(F.col("at") / DAY).alias("day")).agg(F.max("present").alias("peak"))

    names = organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("organization_name"))
    return daily.join(peaks, keys).join(names, "organization_id", "left").select(
        "organization_id", "organization_name", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "encounters", "patients", "peak",
    )


def organization_daily_census_job(spark, root):
    return organization_daily_census(read_table(spark, root, "encounters"), read_table(spark, root, "organizations"))
