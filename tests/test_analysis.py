"""The whole analysis from CSV files. All exports are made up for the test."""

import uuid

import pytest

from tessera.plans import hospital
from tessera.plans.analysis import LISTINGS, QUESTIONS, hospital_analysis
from tessera.sources.schemas import HOSPITAL
from tessera.tables import HOSPITAL_TABLES

LINES = {
    "payers": ["p1,Payer One,,,,,", "p2,NO_INSURANCE,,,,,"],
    "organizations": ['o1,"One, Ltd",a,b,c,,n/a,1.5'],
    "patients": ['a1,1950-01-01,,,"Ann ""A""",Lee,,,,,,F,,,,,,,n/a,n/a'],
    "encounters": [
        'e1,2022-01-01T10:00Z,2022-01-01T11:00Z,a1,o1,p1,wellness,c,"two\nlines",1.5,10.0,0.0,,',
        "e2,2022-01-05T10:00Z,2022-01-07T11:00Z,a1,o1,p2,,c,d,n/a,n/a,n/a,,",
        "e3,bad,,a1,o1,,wellness,c,d,1.0,NaN,NaN,,",
    ],
    "procedures": ["2022-01-01T10:00Z,2022-01-01T10:30Z,a1,e1,c1,Exam,n/a,,", "2022-01-01T10:00Z,,a1,e1,c1,Exam,5.0,,"],
}


@pytest.fixture
def export(tmp_path):
    for name in HOSPITAL_TABLES:
        (tmp_path / name).mkdir()
        header = ",".join(HOSPITAL[name].names).upper()
        for number, line in enumerate(LINES[name]):
            (tmp_path / name / f"part{number}.csv").write_text(f"{header}\n{line}\n", encoding="utf-8")
    return str(tmp_path)


def test_answers_by_hand_and_a_second_run(spark, export):
    db = f"analysis_{uuid.uuid4().hex[:8]}"
    runs = []
    for _ in range(2):
        found = hospital_analysis(spark, export, db).collect()
        runs.append((sorted(map(str, found)), sorted(table.name for table in spark.catalog.listTables(db))))
    assert runs[0] == runs[1] and runs[0][1] == sorted([*HOSPITAL_TABLES, *QUESTIONS, *LISTINGS])
    values = {tuple(row)[:4]: row.value for row in found}
    assert len(values) == len(found)
    expected = {
        ("encounter_class_summary", "wellness", None, "count"): 2,
        ("encounter_class_summary", "wellness", None, "avg_cost"): 10,
        ("encounters_per_year", "2022", None, "encounters"): 2,
        ("class_share_per_year", "2022", None, "pct"): 50,
        ("encounter_length_split", "true", None, "encounters"): 1,
        ("zero_coverage_share", None, None, "zero_coverage"): 1,
        ("zero_coverage_share", None, None, "encounters"): 3,
        ("most_frequent_procedures", "c1", "Exam", "performed"): 2,
        ("priciest_procedure_types", "c1", "Exam", "avg_base_cost"): 5,
        ("avg_claim_by_payer", "p2", None, "avg_claim_cost"): None,  # n/a is null
        ("patients_per_quarter", "2022", "1", "patients"): 1,
        ("readmitted_patients", None, None, "readmissions"): 1,
        ("top_readmitted_patients", "a1", None, "readmissions"): 1,
    }
    assert {key: values[key] for key in expected} == expected
    encounters = {row.id: row for row in spark.table(f"{db}.encounters").collect()}
    assert encounters["e1"].description == "two\nlines" and encounters["e1"].reasoncode is None
    assert encounters["e2"].total_claim_cost is None and str(encounters["e3"].total_claim_cost) == "nan"
    assert spark.table(f"{db}.top_readmitted_patients").first().patient_name == 'Ann "A" Lee'
    assert spark.table(f"{db}.claims_for_year").count() == 2
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_every_question_is_a_job_of_the_library():
    assert all(hasattr(hospital, f"{name}_job") for name in [*QUESTIONS, *LISTINGS])
