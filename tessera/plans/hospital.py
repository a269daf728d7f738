"""Hospital reports over payers, organizations, patients, encounters and procedures.

The tables are raw exports: every field is text except the cost and coordinate
columns, and they carry repeated rows, stray header lines, unparsable times and
keys that match nothing. Each report states how it treats them.

Two forms exist for three reports. The SQL form reads every row; the guarded
form first drops rows whose id (or procedure start) does not look like data,
splits names into two columns and returns cleaned times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import (
    clean_timestamp_text,
    duration_seconds,
    epoch_seconds,
    full_name,
    matches,
    nan_to_null,
    parse_utc,
    utc_quarter,
    utc_year,
)
from tessera.functions.text import HEX_ID, YEAR_PREFIX
from tessera.operators import lookup, prior_max, quartiles, top_n
from tessera.operators.quantiles import approximate_quartiles
from tessera.tables import read_table


def _asc(*names: str) -> list[Column]:
    return [F.asc_nulls_last(n) for n in names]


def guard_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Keep rows whose id starts with a digit or a lower-case a-f (drops header lines)."""
    return df.where(matches(column, HEX_ID))


def guard_starts(df: DataFrame, column: str = "start_time") -> DataFrame:
    """Keep rows whose start time begins with a four-digit year and a dash."""
    return df.where(matches(column, YEAR_PREFIX))


# ---------------------------------------------------------------------------
# Class summary


def encounter_class_summary(encounters: DataFrame) -> DataFrame:
    """Rows and mean claim per non-NULL class text, largest classes first.

    NaN and NULL costs are skipped by the mean but the rows still count."""
    return (
        encounters.where(F.col("encounterclass").isNotNull())
        .groupBy("encounterclass")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(nan_to_null("total_claim_cost")).alias("avg_cost"))
        .orderBy(F.desc("count"), F.asc("encounterclass"))
    )


# ---------------------------------------------------------------------------
# Longest procedures


def longest_procedures(procedures: DataFrame, patients: DataFrame, n: int = 5, guarded: bool = False) -> DataFrame:
    """The n longest procedures with their patient's name.

    SQL form: procedures whose start and stop are non-NULL text; the duration is
    NULL when either does not parse and such rows sort last; one name column.
    Guarded form: junk rows dropped, rows without a duration dropped, first and
    last names apart, times returned with ``T`` and ``Z`` cleaned away.

    The patient join can only repeat a procedure (for repeated patient rows),
    never drop one, and every ordering key but the name comes from the procedure,
    so the top n procedures are taken first and only they are joined.
    """
    if guarded:
        procedures = guard_starts(procedures)
        patients = guard_ids(patients)
    procs = procedures.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("start_time"),
        F.col("stop_time"),
        duration_seconds("start_time", "stop_time").alias("duration_sec"),
    )
    if guarded:
        procs = procs.where(F.col("duration_sec").isNotNull()).select(
            "patient_id",
            "encounter_id",
            clean_timestamp_text("start_time").alias("start_time"),
            clean_timestamp_text("stop_time").alias("stop_time"),
            "duration_sec",
        )
        names = patients.select("id", "first", "last")
        name_cols = ["first", "last"]
    else:
        procs = procs.where(F.col("start_time").isNotNull() & F.col("stop_time").isNotNull())
        names = patients.select("id", full_name("first", "last").alias("patient_name"))
        name_cols = ["patient_name"]
    proc_order = [F.desc_nulls_last("duration_sec"), *_asc("patient_id", "encounter_id", "start_time", "stop_time")]
    best = top_n(procs, proc_order, n)
    joined = lookup(best, names, "patient_id", "id")
    if guarded:
        cols = ["patient_id", "first", "last", "encounter_id", "start_time", "stop_time", "duration_sec"]
    else:
        cols = ["patient_id", "patient_name", "encounter_id", "start_time", "stop_time", "duration_sec"]
    return top_n(joined.select(*cols), [*proc_order, *_asc(*name_cols)], n)


# ---------------------------------------------------------------------------
# Costliest procedures


def costliest_procedures(
    procedures: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    patients: DataFrame,
    n: int = 5,
    guarded: bool = False,
) -> DataFrame:
    """The n costliest procedures whose encounter exists, with payer and patient.

    Procedures join every encounter row with an equal id (an orphan procedure is
    dropped, a repeated encounter row repeats it); the payer comes from the
    encounter, the patient from the procedure's own patient column. NaN costs
    count as NULL and sort last.

    The inner join can drop procedures, so it comes before the top n; only the columns that
    rank a row pass through it. Patient names rank last and their join drops nothing, so
    they are looked up for the n best rows alone.
    """
    if guarded:
        procedures = guard_starts(procedures)
        encounters = guard_ids(encounters)
        payers = guard_ids(payers)
        patients = guard_ids(patients)
    fact = procedures.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        nan_to_null("base_cost").alias("procedure_cost"),
    )
    enc = encounters.select(F.col("id").alias("enc_id"), F.col("payer").alias("enc_payer"))
    payer_names = payers.select(F.col("id").alias("payer_key"), F.col("name").alias("payer_name"))
    if guarded:
        people = patients.select(F.col("id").alias("person_id"), "first", "last")
        name_cols = ["first", "last"]
    else:
        people = patients.select(F.col("id").alias("person_id"), full_name("first", "last").alias("patient_name"))
        name_cols = ["patient_name"]

    joined = fact.join(enc, F.col("encounter_id") == F.col("enc_id")).join(
        payer_names, F.col("enc_payer") == F.col("payer_key"), "left"
    )
    order = [F.desc_nulls_last("procedure_cost"), *_asc("patient_id", "encounter_id", "payer_name")]
    ranked = top_n(joined.select("procedure_cost", "patient_id", "encounter_id", "payer_name"), order, n)
    best = top_n(lookup(ranked, people, "patient_id", "person_id"), [*order, *_asc(*name_cols)], n)
    if guarded:
        return best.select("procedure_cost", "patient_id", "first", "last", "payer_name", "encounter_id")
    return best.select("patient_id", "patient_name", "encounter_id", "payer_name", "procedure_cost")


# ---------------------------------------------------------------------------
# Claims for a year


def claims_for_year(encounters: DataFrame, payers: DataFrame, year: int = 2022, guarded: bool = False) -> DataFrame:
    """Every encounter whose start text begins with the year, with its payer's
    name and coverage, by claim cost descending (NULL and NaN last)."""
    if guarded:
        encounters = guard_ids(encounters)
        payers = guard_ids(payers)
    in_year = encounters.where(F.col("start_time").startswith(str(year))).select(
        "payer", "payer_coverage", F.col("id").alias("encounter_id"), "total_claim_cost"
    )
    names = payers.select(F.col("id").alias("payer_key"), F.col("name").alias("payer_organization"))
    joined = in_year.join(names, F.col("payer") == F.col("payer_key"), "left")
    return joined.orderBy(F.desc_nulls_last(nan_to_null("total_claim_cost")), F.asc("encounter_id")).select(
        "payer_organization", "payer_coverage", "encounter_id", "total_claim_cost"
    )


# ---------------------------------------------------------------------------
# Encounter volumes


def _started(encounters: DataFrame) -> DataFrame:
    return encounters.withColumn("start_ts", parse_utc("start_time")).where(F.col("start_ts").isNotNull())


def encounters_per_year(encounters: DataFrame) -> DataFrame:
    """Rows per UTC year of a parsed start; unparsable starts are left out."""
    return _started(encounters).groupBy(utc_year("start_ts").alias("year")).agg(F.count(F.lit(1)).alias("encounters"))


def class_share_per_year(encounters: DataFrame) -> DataFrame:
    """Per year and class text (NULL is its own class): rows and percent of the year."""
    counts = (
        _started(encounters)
        .groupBy(utc_year("start_ts").alias("year"), "encounterclass")
        .agg(F.count(F.lit(1)).alias("encounters"))
    )
    year_total = F.sum("encounters").over(Window.partitionBy("year"))
    return counts.withColumn("pct", F.col("encounters") * 100.0 / year_total)


def encounter_length_split(encounters: DataFrame, hours: int = 24) -> DataFrame:
    """Encounters lasting strictly longer than ``hours`` versus the rest, with percents.
    Rows without a parsable start and stop are left out; negatives are not over."""
    durations = encounters.select(duration_seconds("start_time", "stop_time").alias("d")).where(F.col("d").isNotNull())
    counts = durations.groupBy((F.col("d") > hours * 3600).alias("over_threshold")).agg(
        F.count(F.lit(1)).alias("encounters")
    )
    return counts.withColumn("pct", F.col("encounters") * 100.0 / F.sum("encounters").over(Window.partitionBy()))


def zero_coverage_share(encounters: DataFrame) -> DataFrame:
    """Rows whose coverage equals 0 (NULL and NaN are not zero) as a share of all rows."""
    agg = encounters.agg(
        F.count_if(F.col("payer_coverage") == 0).alias("zero_coverage"), F.count(F.lit(1)).alias("encounters")
    )
    return agg.withColumn("pct", F.try_divide(F.col("zero_coverage") * 100.0, F.col("encounters")))


def patients_per_quarter(encounters: DataFrame, classes: list[str] | None = None, approximate: bool = False) -> DataFrame:
    """Distinct patient texts per UTC (year, quarter) of a parsed start.

    ``classes`` narrows which encounter classes count as admissions. With
    ``approximate`` the count comes from a HyperLogLog++ sketch (about 0.5%
    relative error) instead of an exact distinct aggregation."""
    rows = _started(encounters).where(F.col("patient").isNotNull())
    if classes is not None:
        rows = rows.where(F.col("encounterclass").isin(list(classes)))
    count = F.approx_count_distinct("patient", 0.005) if approximate else F.count_distinct("patient")
    return rows.groupBy(utc_year("start_ts").alias("year"), utc_quarter("start_ts").alias("quarter")).agg(
        count.alias("patients")
    )


# ---------------------------------------------------------------------------
# Procedure types


def _procedure_types(procedures: DataFrame) -> DataFrame:
    return procedures.groupBy("code", "description").agg(
        F.count(F.lit(1)).alias("performed"), F.avg(nan_to_null("base_cost")).alias("avg_base_cost")
    )


def most_frequent_procedures(procedures: DataFrame, n: int = 10) -> DataFrame:
    """The n most performed (code, description) pairs, with their mean base cost."""
    order = [F.desc("performed"), *_asc("code", "description")]
    return top_n(_procedure_types(procedures), order, n)


def priciest_procedure_types(procedures: DataFrame, n: int = 10) -> DataFrame:
    """The n (code, description) pairs with the highest mean base cost."""
    order = [F.desc_nulls_last("avg_base_cost"), *_asc("code", "description")]
    return top_n(_procedure_types(procedures), order, n)


# ---------------------------------------------------------------------------
# Payers and organizations


def avg_claim_by_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Rows and mean claim per payer text (NULL is one group), unmatched ids kept.
    Aggregating before the join means only one row per payer meets the payers table."""
    per_payer = encounters.groupBy(F.col("payer").alias("payer_id")).agg(
        F.count(F.lit(1)).alias("encounters"), F.avg(nan_to_null("total_claim_cost")).alias("avg_claim_cost")
    )
    names = payers.select(F.col("id").alias("payer_key"), F.col("name").alias("payer_name"))
    return per_payer.join(names, F.col("payer_id") == F.col("payer_key"), "left").select(
        "payer_id", "payer_name", "encounters", "avg_claim_cost"
    )


def payer_claims_per_year(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per payer text and UTC start year: rows, summed claims and summed coverage."""
    per_group = (
        _started(encounters)
        .groupBy(F.col("payer").alias("payer_id"), utc_year("start_ts").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.sum(nan_to_null("total_claim_cost")).alias("total_claim_cost"),
            F.sum(nan_to_null("payer_coverage")).alias("total_coverage"),
        )
    )
    names = payers.select(F.col("id").alias("payer_key"), F.col("name").alias("payer_name"))
    return per_group.join(names, F.col("payer_id") == F.col("payer_key"), "left").select(
        "payer_id", "year", "payer_name", "encounters", "total_claim_cost", "total_coverage"
    )


def organization_encounters_per_year(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Per organization text and UTC start year: rows, with the organization's name."""
    per_group = (
        _started(encounters)
        .groupBy(F.col("organization").alias("organization_id"), utc_year("start_ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("encounters"))
    )
    names = organizations.select(F.col("id").alias("org_key"), F.col("name").alias("organization_name"))
    return per_group.join(names, F.col("organization_id") == F.col("org_key"), "left").select(
        "organization_id", "year", "organization_name", "encounters"
    )


def procedure_cost_by_class(procedures: DataFrame, encounters: DataFrame) -> DataFrame:
    """Procedure rows, summed and mean base cost per class of the joined encounter.

    Procedures are first reduced to one row per encounter (rows, cost sum, cost
    count); that aggregation already partitions them by encounter, so the join
    with the de-duplicated encounters shuffles only the encounter side."""
    per_encounter = procedures.groupBy("encounter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nan_to_null("base_cost")).alias("cost_sum"),
        F.count(nan_to_null("base_cost")).alias("cost_n"),
    )
    classes = encounters.select("id", "encounterclass").dropDuplicates(["id"])
    joined = per_encounter.join(classes, F.col("encounter") == F.col("id"), "inner")
    return joined.groupBy("encounterclass").agg(
        F.sum("rows").alias("procedures"),
        F.sum("cost_sum").alias("total_base_cost"),
        (F.sum("cost_sum") / F.sum("cost_n")).alias("avg_base_cost"),
    )


# ---------------------------------------------------------------------------
# Readmissions

READMISSION_COLUMNS = ["id", "patient", "start_s", "stop_s", "total_claim_cost", "start_ts"]


def readmission_flags(
    encounters: DataFrame, days: int = 30, classes: list[str] | None = None, chunk_seconds: int = 31 * 86400
) -> DataFrame:
    """One row per distinct encounter with a parsed start and a patient, flagged
    ``readmission`` when its start lies 0 to ``days`` days (inclusive) after the
    latest parsed stop among that patient's earlier encounters, ordered by (start, id).

    Identical rows count once (rows with equal ids are copies). Overlapping stays
    give a negative gap and do not count; earlier encounters without a stop are
    ignored. The latest earlier stop comes from ``prior_max``, which splits each
    patient's history into time chunks so that a patient with a large share of
    all encounters does not end up in one task.
    """
    rows = encounters.where(F.col("patient").isNotNull())
    if classes is not None:
        rows = rows.where(F.col("encounterclass").isin(list(classes)))
    rows = (
        rows.select(
            "id",
            "patient",
            "encounterclass",
            epoch_seconds("start_time").alias("start_s"),
            epoch_seconds("stop_time").alias("stop_s"),
            nan_to_null("total_claim_cost").alias("total_claim_cost"),
            parse_utc("start_time").alias("start_ts"),
        )
        .where(F.col("start_s").isNotNull())
    )
    flagged = prior_max(rows, "patient", "start_s", "id", "stop_s", "prior_stop", chunk_seconds, distinct=True)
    gap = F.col("start_s") - F.col("prior_stop")
    return flagged.withColumn("readmission", F.coalesce((gap >= 0) & (gap <= days * 86400), F.lit(False)))


def readmitted_patients(encounters: DataFrame, days: int = 30, classes: list[str] | None = None) -> DataFrame:
    """Patients with at least one readmission, and the number of readmissions."""
    flags = readmission_flags(encounters, days, classes).where("readmission")
    return flags.agg(F.count_distinct("patient").alias("patients"), F.count(F.lit(1)).alias("readmissions"))


def top_readmitted_patients(
    encounters: DataFrame, patients: DataFrame, n: int = 10, days: int = 30, classes: list[str] | None = None
) -> DataFrame:
    """The n patients with most readmissions (ties by id), with ``first last`` names.
    Names are looked up for the n winners only."""
    counts = (
        readmission_flags(encounters, days, classes)
        .where("readmission")
        .groupBy(F.col("patient").alias("patient_id"))
        .agg(F.count(F.lit(1)).alias("readmissions"))
    )
    order = [F.desc("readmissions"), F.asc("patient_id")]
    best = top_n(counts, order, n)
    names = patients.dropDuplicates(["id"]).select(F.col("id"), full_name("first", "last").alias("patient_name"))
    joined = lookup(best, names, "patient_id", "id")
    return top_n(joined.select("patient_id", "patient_name", "readmissions"), order, n)


def readmission_rate_by_class(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Per encounter class text (NULL is its own class): distinct encounters, those
    that are readmissions within ``days`` of an earlier encounter's end (of any
    class), and their percentage, to see which kinds of visit bring patients back."""
    flags = readmission_flags(encounters, days)
    return flags.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if("readmission").alias("readmissions"),
        (F.count_if("readmission") * 100.0 / F.count(F.lit(1))).alias("pct"),
    )


def patient_encounter_history(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Per patient: distinct encounters, first and last start, summed claims and readmissions."""
    flags = readmission_flags(encounters, days)
    return flags.groupBy(F.col("patient").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.count_if("readmission").alias("readmissions"),
    )


# ---------------------------------------------------------------------------
# Patients and data quality


def patient_counts_by_state(patients: DataFrame) -> DataFrame:
    """Distinct patient ids and deceased ones per (state, gender) text."""
    return patients.groupBy("state", "gender").agg(
        F.count_distinct("id").alias("patients"),
        F.count_distinct(F.when(F.col("deathdate").isNotNull(), F.col("id"))).alias("deceased"),
    )


REFERENCES = (
    ("procedures", "encounter", "encounters"),
    ("procedures", "patient", "patients"),
    ("encounters", "patient", "patients"),
    ("encounters", "payer", "payers"),
    ("encounters", "organization", "organizations"),
)


def hospital_orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference between the tables: referring rows, NULL references and
    references matching no id of the target table (exact text)."""
    parts = []
    for source, column, target in REFERENCES:
        ids = tables[target].select(F.col("id").alias("__target")).where(F.col("__target").isNotNull()).distinct()
        refs = tables[source].select(F.col(column).alias("__ref"))
        marked = refs.join(ids.withColumn("__hit", F.lit(True)), F.col("__ref") == F.col("__target"), "left")
        parts.append(
            marked.agg(
                F.lit(f"{source}.{column}").alias("reference"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("__ref").isNull()).alias("null_refs"),
                F.count_if(F.col("__ref").isNotNull() & F.col("__hit").isNull()).alias("unmatched"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Encounter lengths


def _durations_by_class(encounters: DataFrame) -> DataFrame:
    return encounters.where(F.col("encounterclass").isNotNull()).select(
        "encounterclass", duration_seconds("start_time", "stop_time").cast("double").alias("d")
    ).where(F.col("d").isNotNull())


def encounter_duration_quartiles(encounters: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of encounter length (seconds) per class text."""
    return quartiles(_durations_by_class(encounters), "encounterclass", "d")


def procedure_duration_by_code(procedures: DataFrame) -> DataFrame:
    """Exact quartiles of procedure length (seconds) per code, the most varied codes first.

    ``iqr`` is the distance between the outer quartiles. Rows without a parsed start and stop
    are left out; negative lengths and repeated rows count."""
    lengths = procedures.select("code", duration_seconds("start_time", "stop_time").alias("d"))
    found = quartiles(lengths.where("code is not null"), "code", "d")
    return found.withColumn("iqr", F.col("q3") - F.col("q1")).orderBy(F.desc("iqr"))


def encounter_duration_quantiles_approx(encounters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per class from a mergeable quantile sketch, without a sort."""
    q = approximate_quartiles("d", accuracy)
    agg = _durations_by_class(encounters).groupBy("encounterclass").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("encounterclass", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def encounter_class_summary_job(spark, root):
    return encounter_class_summary(*_t(spark, root, "encounters"))


def longest_procedures_job(spark, root):
    return longest_procedures(*_t(spark, root, "procedures", "patients"))


def longest_procedures_guarded_job(spark, root):
    return longest_procedures(*_t(spark, root, "procedures", "patients"), guarded=True)


def costliest_procedures_job(spark, root):
    return costliest_procedures(*_t(spark, root, "procedures", "encounters", "payers", "patients"))


def costliest_procedures_guarded_job(spark, root):
    return costliest_procedures(*_t(spark, root, "procedures", "encounters", "payers", "patients"), guarded=True)


def claims_for_year_job(spark, root):
    return claims_for_year(*_t(spark, root, "encounters", "payers"))


def claims_for_year_guarded_job(spark, root):
    return claims_for_year(*_t(spark, root, "encounters", "payers"), guarded=True)


def encounters_per_year_job(spark, root):
    return encounters_per_year(*_t(spark, root, "encounters"))


def class_share_per_year_job(spark, root):
    return class_share_per_year(*_t(spark, root, "encounters"))


def encounter_length_split_job(spark, root):
    return encounter_length_split(*_t(spark, root, "encounters"))


def zero_coverage_share_job(spark, root):
    return zero_coverage_share(*_t(spark, root, "encounters"))


def most_frequent_procedures_job(spark, root):
    return most_frequent_procedures(*_t(spark, root, "procedures"))


def priciest_procedure_types_job(spark, root):
    return priciest_procedure_types(*_t(spark, root, "procedures"))


def avg_claim_by_payer_job(spark, root):
    return avg_claim_by_payer(*_t(spark, root, "encounters", "payers"))


def patients_per_quarter_job(spark, root):
    return patients_per_quarter(*_t(spark, root, "encounters"))


def patients_per_quarter_approx_job(spark, root):
    return patients_per_quarter(*_t(spark, root, "encounters"), approximate=True)


def readmission_rate_by_class_job(spark, root):
    return readmission_rate_by_class(*_t(spark, root, "encounters"))


def readmitted_patients_job(spark, root):
    return readmitted_patients(*_t(spark, root, "encounters"))


def top_readmitted_patients_job(spark, root):
    return top_readmitted_patients(*_t(spark, root, "encounters", "patients"))


def patient_encounter_history_job(spark, root):
    return patient_encounter_history(*_t(spark, root, "encounters"))


def payer_claims_per_year_job(spark, root):
    return payer_claims_per_year(*_t(spark, root, "encounters", "payers"))


def organization_encounters_per_year_job(spark, root):
    return organization_encounters_per_year(*_t(spark, root, "encounters", "organizations"))


def procedure_cost_by_class_job(spark, root):
    return procedure_cost_by_class(*_t(spark, root, "procedures", "encounters"))


def patient_counts_by_state_job(spark, root):
    return patient_counts_by_state(*_t(spark, root, "patients"))


def hospital_orphan_references_job(spark, root):
    names = ("procedures", "encounters", "patients", "payers", "organizations")
    return hospital_orphan_references(dict(zip(names, _t(spark, root, *names))))


def encounter_duration_quartiles_job(spark, root):
    return encounter_duration_quartiles(*_t(spark, root, "encounters"))


def procedure_duration_by_code_job(spark, root):
    return procedure_duration_by_code(*_t(spark, root, "procedures"))


def encounter_duration_quantiles_approx_job(spark, root):
    return encounter_duration_quantiles_approx(*_t(spark, root, "encounters"))


def procedure_code_heavy_hitters_approx(procedures: DataFrame, share: float = 0.01) -> DataFrame:
    """Procedure codes holding at least ``share`` of all procedure rows."""
    from tessera.operators.frequent import heavy_hitters

    return heavy_hitters(procedures.select("code"), "code", share)


def procedure_code_heavy_hitters_approx_job(spark, root):
    return procedure_code_heavy_hitters_approx(*_t(spark, root, "procedures"))


def hospital_catalog_register_job(spark, root):
    from tessera.sources.catalog import register_tables

    return register_tables(spark, root)


def hospital_parquet_ingest_job(spark, root):
    from tessera.session import run_dir
    from tessera.sources.ingest import ingest_hospital
    from tessera.tables import HOSPITAL_TABLES, read_tables

    return ingest_hospital(spark, read_tables(spark, root, HOSPITAL_TABLES), run_dir(spark, "hospital_ingest"))
