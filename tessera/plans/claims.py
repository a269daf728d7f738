"""What visits were charged and who paid: line items against totals, coverage by payer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import nan_to_null
from tessera.tables import read_table


def claim_line_item_audit(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Every encounter's total claim against its own cost plus its procedures' costs.

    ``unexplained`` is what the line items don't account for, in cents; negative where the
    claim is lower than they are, null where the encounter lacks an amount. Identical
    encounters count once, repeated procedures count each time, and costs that are null or NaN
    add nothing. Procedures are summed up per encounter before they meet the encounters."""
    amounts = [nan_to_null(name).alias(name) for name in ("base_encounter_cost", "total_claim_cost")]
    visits = encounters.select(F.col("id").alias("encounter_id"), *amounts).distinct()
    items = procedures.groupBy(F.col("encounter").alias("encounter_id")).agg(
        F.count("*").alias("procedures"), F.sum(nan_to_null("base_cost")).alias("procedure_cost")
    )
    joined = visits.join(items, "encounter_id", "left").fillna(0, ["procedures", "procedure_cost"])
    rest = F.col("total_claim_cost") - F.col("base_encounter_cost") - F.col("procedure_cost")
    return joined.select(
        "encounter_id", "base_encounter_cost", "procedures", "procedure_cost", "total_claim_cost", F.round(rest, 2).alias("unexplained")
    )


def payer_coverage_ratio_by_class(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Total coverage over total claims per payer and encounter class.

    Only rows with both amounts count, so that both totals cover the same visits. A missing
    payer or class is a value of its own. The ratio is null where nothing was claimed."""
    amounts = [nan_to_null(name).alias(name) for name in ("payer_coverage", "total_claim_cost")]
    rows = encounters.select(F.col("payer").alias("payer_id"), "encounterclass", *amounts).dropna(subset=["payer_coverage", "total_claim_cost"])
    totals = rows.groupBy("payer_id", "encounterclass").agg(
        F.count("*").alias("encounters"), F.sum("payer_coverage").alias("total_coverage"), F.sum("total_claim_cost").alias("total_claim_cost")
    )
    names = payers.select(F.col("id").alias("payer_id"), F.col("name").alias("payer_name"))
    return totals.join(names, "payer_id", "left").select(
        "payer_id", "payer_name", "encounterclass", "encounters", "total_coverage", "total_claim_cost",
        F.try_divide("total_coverage", "total_claim_cost").alias("coverage_ratio"),
    )


def claim_line_item_audit_job(spark, root):
    return claim_line_item_audit(read_table(spark, root, "encounters"), read_table(spark, root, "procedures"))


def payer_coverage_ratio_by_class_job(spark, root):
    return payer_coverage_ratio_by_class(read_table(spark, root, "encounters"), read_table(spark, root, "payers"))
