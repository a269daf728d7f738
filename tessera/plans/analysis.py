"""The whole hospital analysis in one job: SQL tables over raw CSV exports, every question
answered and saved, and all figures in one long table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.plans import hospital
from tessera.sources.catalog import register_csv_folders, save_table

#: Each question with its job, the tables that the job takes, and the columns that name a row.
QUESTIONS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...], tuple[str, ...]]] = {
    "encounter_class_summary": (hospital.encounter_class_summary, ("encounters",), ("encounterclass",)),
    "encounters_per_year": (hospital.encounters_per_year, ("encounters",), ("year",)),
    "class_share_per_year": (hospital.class_share_per_year, ("encounters",), ("year", "encounterclass")),
    "encounter_length_split": (hospital.encounter_length_split, ("encounters",), ("over_threshold",)),
    "zero_coverage_share": (hospital.zero_coverage_share, ("encounters",), ()),
    "most_frequent_procedures": (hospital.most_frequent_procedures, ("procedures",), ("code", "description")),
    "priciest_procedure_types": (hospital.priciest_procedure_types, ("procedures",), ("code", "description")),
    "avg_claim_by_payer": (hospital.avg_claim_by_payer, ("encounters", "payers"), ("payer_id",)),
    "patients_per_quarter": (hospital.patients_per_quarter, ("encounters",), ("year", "quarter")),
    "readmitted_patients": (hospital.readmitted_patients, ("encounters",), ()),
    "top_readmitted_patients": (hospital.top_readmitted_patients, ("encounters", "patients"), ("patient_id",)),
}

#: Listings that are saved beside the answers.
LISTINGS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "longest_procedures": (hospital.longest_procedures, ("procedures", "patients")),
    "costliest_procedures": (hospital.costliest_procedures, ("procedures", "encounters", "payers", "patients")),
    "claims_for_year": (hospital.claims_for_year, ("encounters", "payers")),
}


def _figures(question: str, answer: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per row and number of an answer."""
    numbers = [field.name for field in answer.schema if isinstance(field.dataType, NumericType) and field.name not in keys]
    named = [F.col(key).cast("string") for key in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers)))
    rows = answer.select(F.lit(question).alias("question"), named[0].alias("key1"), named[1].alias("key2"), values.alias("figure"))
    return rows.select("question", "key1", "key2", "figure.*")


def hospital_analysis(spark: SparkSession, root: str, db: str = "hospital_analysis") -> DataFrame:
    """Answer all questions from the folders ``<root>/<table>`` of CSV files.

    The five folders become tables of ``db``, and so does every answer and listing, under its
    question's name. Returns ``question, key1, key2, measure, value``: every number of every
    answer, with the values that name its row as text. Running it again replaces the answers
    and leaves the same tables."""
    register_csv_folders(spark, root, db)

    def saved(name: str, job: Callable[..., DataFrame], sources: tuple[str, ...]) -> DataFrame:
        return save_table(job(*(spark.table(f"{db}.{source}") for source in sources)), f"{db}.{name}")

    for name, (job, sources) in LISTINGS.items():
        saved(name, job, sources)
    answers = [_figures(name, saved(name, job, sources), keys) for name, (job, sources, keys) in QUESTIONS.items()]
    return reduce(DataFrame.unionByName, answers)
