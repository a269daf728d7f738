import pytest
from pyspark.sql import functions as F

from tessera.plans import hospital as H
from tessera.plans import hospital_sql as S
from tests.builders import encounter, rows
from tests.compare import assert_same, duck, rows_of

DUCKDB_CHECKS = [
    ("encounter_class_summary", S.ENCOUNTER_CLASS_SUMMARY, False),
    ("longest_procedures", S.LONGEST_PROCEDURES, True),
    ("longest_procedures_guarded", S.LONGEST_PROCEDURES_GUARDED, True),
    ("costliest_procedures", S.COSTLIEST_PROCEDURES, True),
    ("costliest_procedures_guarded", S.COSTLIEST_PROCEDURES_GUARDED, True),
    ("claims_for_year", S.CLAIMS_FOR_YEAR, False),
    ("claims_for_year_guarded", S.CLAIMS_FOR_YEAR_GUARDED, False),
    ("encounters_per_year", S.ENCOUNTERS_PER_YEAR, False),
    ("class_share_per_year", S.CLASS_SHARE_PER_YEAR, False),
    ("encounter_length_split", S.ENCOUNTER_LENGTH_SPLIT, False),
    ("zero_coverage_share", S.ZERO_COVERAGE_SHARE, False),
    ("most_frequent_procedures", S.MOST_FREQUENT_PROCEDURES, True),
    ("priciest_procedure_types", S.PRICIEST_PROCEDURE_TYPES, True),
    ("avg_claim_by_payer", S.AVG_CLAIM_BY_PAYER, False),
    ("patients_per_quarter", S.PATIENTS_PER_QUARTER, False),
    ("readmitted_patients", S.READMITTED_PATIENTS, False),
    ("top_readmitted_patients", S.TOP_READMITTED_PATIENTS, True),
    ("patient_encounter_history", S.PATIENT_ENCOUNTER_HISTORY, False),
    ("readmission_rate_by_class", S.READMISSION_RATE_BY_CLASS, False),
    ("payer_claims_per_year", S.PAYER_CLAIMS_PER_YEAR, False),
    ("organization_encounters_per_year", S.ORGANIZATION_ENCOUNTERS_PER_YEAR, False),
    ("procedure_cost_by_class", S.PROCEDURE_COST_BY_CLASS, False),
    ("patient_counts_by_state", S.PATIENT_COUNTS_BY_STATE, False),
    ("hospital_orphan_references", S.HOSPITAL_ORPHAN_REFERENCES, False),
    ("encounter_duration_quartiles", S.ENCOUNTER_DURATION_QUARTILES, False),
    ("hospital_catalog_register", S.HOSPITAL_CATALOG_REGISTER, False),
]


@pytest.mark.parametrize("name, sql, ordered", DUCKDB_CHECKS, ids=[o[0] for o in DUCKDB_CHECKS])
def test_matches_duckdb(spark, root, name, sql, ordered):
    got = rows_of(getattr(H, f"{name}_job")(spark, root))
    assert_same(got, duck(root, sql), ordered)


def test_class_summary_counts_bad_costs(spark):
    enc = rows(spark, "encounters", [
        encounter("a1", "2022-01-01T00:00:00Z", cls="x", claim=10.0),
        encounter("a2", "2022-01-01T00:00:00Z", cls="x", claim=float("nan")),
        encounter("a3", "2022-01-01T00:00:00Z", cls="x", claim=None),
        encounter("a4", "2022-01-01T00:00:00Z", cls=None, claim=5.0),
    ])
    assert [tuple(r) for r in H.encounter_class_summary(enc).collect()] == [("x", 3, 10.0)]


def test_length_split_threshold(spark):
    enc = rows(spark, "encounters", [
        encounter("a1", "2022-01-01T00:00:00Z", "2022-01-02T00:00:00Z"),
        encounter("a2", "2022-01-01T00:00:00Z", "2022-01-02T00:00:01Z"),
        encounter("a3", "2022-01-01T00:00:00Z", "bad"),
    ])
    got = {r["over_threshold"]: (r["encounters"], r["pct"]) for r in H.encounter_length_split(enc).collect()}
    assert got == {False: (1, 50.0), True: (1, 50.0)}


def _readmissions(spark, records):
    enc = rows(spark, "encounters", records)
    return tuple(H.readmitted_patients(enc).first())


def test_readmission_gaps(spark):
    day = 86400
    import datetime as dt

    def at(sec):
        return (dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ")

    base = 10 * day
    recs = []
    for i, gap in enumerate([-1, 0, 30 * day, 30 * day + 1]):
        p = f"p{i}"
        recs.append(encounter(f"{p}a", at(0), at(base), patient=p))
        recs.append(encounter(f"{p}b", at(base + gap), at(base + gap + 60), patient=p))
    assert _readmissions(spark, recs) == (2, 2)


def test_readmission_measures_from_latest_stop(spark):
    # A long stay (days 0-50) holds a short visit on day 5; day 60 is within 30 days of day 50 only.
    recs = [
        encounter("e1", "2022-01-01T00:00:00Z", "2022-02-20T00:00:00Z"),
        encounter("e2", "2022-01-06T00:00:00Z", "2022-01-06T01:00:00Z"),
        encounter("e3", "2022-03-02T00:00:00Z", "2022-03-02T01:00:00Z"),
    ]
    assert _readmissions(spark, recs) == (1, 1)


def test_readmission_counts_repeated_rows_once(spark):
    recs = [
        encounter("e1", "2022-01-01T00:00:00Z", "2022-01-02T00:00:00Z"),
        encounter("e2", "2022-01-05T00:00:00Z", "2022-01-05T01:00:00Z"),
        encounter("e2", "2022-01-05T00:00:00Z", "2022-01-05T01:00:00Z"),
    ]
    assert _readmissions(spark, recs) == (1, 1)


def test_readmission_chunking_does_not_change_result(spark, sf001):
    from tessera.tables import read_table

    enc = read_table(spark, sf001, "encounters")
    monthly = H.readmission_flags(enc).where("readmission").select("id").collect()
    daily = H.readmission_flags(enc, chunk_seconds=86400).where("readmission").select("id").collect()
    yearly = H.readmission_flags(enc, chunk_seconds=400 * 86400).where("readmission").select("id").collect()
    assert sorted(monthly) == sorted(daily) == sorted(yearly)


def test_claims_for_year_prefix_not_parse(spark):
    enc = rows(spark, "encounters", [
        encounter("a1", "2021-12-31T23:59:59Z", claim=1.0),
        encounter("a2", "2022-01-01T00:00:00Z", claim=2.0),
        encounter("a3", "2022-bad", claim=float("nan")),
    ])
    payers = rows(spark, "payers", [])
    got = [r["encounter_id"] for r in H.claims_for_year(enc, payers, 2022).collect()]
    assert got == ["a2", "a3"]


def test_guarded_and_sql_forms_agree_on_clean_rows(spark, sf001):
    from tessera.tables import read_table

    enc, pay = read_table(spark, sf001, "encounters"), read_table(spark, sf001, "payers")
    clean = enc.where(F.col("id").rlike("^[0-9a-f]"))
    a = sorted(map(tuple, H.claims_for_year(clean, pay).collect()), key=str)
    b = sorted(map(tuple, H.claims_for_year(clean, pay, guarded=True).collect()), key=str)
    assert a == b


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tessera.tables import read_table

    enc = read_table(spark, sf001, "encounters")
    a = sorted(map(tuple, H.patients_per_quarter(enc).collect()))
    b = sorted(map(tuple, H.patients_per_quarter(enc.repartition(7)).collect()))
    assert a == b


def test_costliest_procedures_by_hand(spark):
    procedures = spark.createDataFrame(
        [("p1", "e1", 10.0), ("p2", "lost", 99.0), ("p2", "e2", 10.0), ("p3", "e2", float("nan")), ("gone", "e3", 50.0), (None, "e3", 7.0)],
        "patient string, encounter string, base_cost double",
    )
    encounters = spark.createDataFrame([("e1", "y"), ("e1", "y"), ("e2", None), ("e3", "y")], "id string, payer string")
    payers = spark.createDataFrame([("y", "Yes Care")], "id string, name string")
    patients = spark.createDataFrame(
        [("p1", "Ann", "Ash"), ("p2", "Bo", "Birch"), ("p2", "Al", "Birch"), ("p3", "Cy", "Cedar")], "id string, first string, last string"
    )
    found = rows_of(H.costliest_procedures(procedures, encounters, payers, patients, n=10))
    assert found == [
        ("gone", None, "e3", "Yes Care", 50.0),
        ("p1", "Ann Ash", "e1", "Yes Care", 10.0),
        ("p1", "Ann Ash", "e1", "Yes Care", 10.0),
        ("p2", "Al Birch", "e2", None, 10.0),
        ("p2", "Bo Birch", "e2", None, 10.0),
        (None, None, "e3", "Yes Care", 7.0),
        ("p3", "Cy Cedar", "e2", None, None),
    ]
    assert rows_of(H.costliest_procedures(procedures, encounters, payers, patients, n=4)) == found[:4]


def test_heavy_hitters_bounds(spark, sf001):
    from tessera.tables import read_table

    procs = read_table(spark, sf001, "procedures")
    n = procs.count()
    exact = {r["code"]: r["count"] for r in procs.groupBy("code").count().collect()}
    got = {r["code"]: r["approx_count"] for r in H.procedure_code_heavy_hitters_approx(procs).collect()}
    assert all(c in got for c, k in exact.items() if k >= 0.01 * n)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_approximate_distinct_within_two_percent(spark, sf001):
    from tessera.tables import read_table

    enc = read_table(spark, sf001, "encounters")
    exact = {(r[0], r[1]): r[2] for r in H.patients_per_quarter(enc).collect()}
    approx = {(r[0], r[1]): r[2] for r in H.patients_per_quarter(enc, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.02 * v for k, v in exact.items())


def test_approximate_quartiles_rank_error(spark, sf001):
    from tessera.tables import read_table

    enc = read_table(spark, sf001, "encounters")
    durations = {}
    for r in H._durations_by_class(enc).collect():
        durations.setdefault(r["encounterclass"], []).append(r["d"])
    for r in H.encounter_duration_quantiles_approx(enc).collect():
        values = sorted(durations[r["encounterclass"]])
        n = len(values)
        assert r["n"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i for i, x in enumerate(values) if x == v]
            # A returned value is a real duration, so its rank is whole: half a rank is the floor.
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(0.01 * n, 0.5) + 1e-9


def test_ingest_counts_match_duckdb(spark, root, tmp_path):
    from tessera.sources.ingest import ingest_hospital
    from tessera.tables import HOSPITAL_TABLES, read_table

    tables = {n: read_table(spark, root, n) for n in HOSPITAL_TABLES}
    assert_same(rows_of(ingest_hospital(spark, tables, str(tmp_path))), duck(root, S.HOSPITAL_PARQUET_INGEST))
