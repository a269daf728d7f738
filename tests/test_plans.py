"""Physical plan shapes the jobs rely on."""

import io
from contextlib import redirect_stdout

from tessera.plans import hospital as H
from tessera.plans import knn as K


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_top_n_reports_use_take_ordered(spark, sf001):
    for job in (H.most_frequent_procedures_job, H.priciest_procedure_types_job, K.knn_neighbors_job):
        assert "TakeOrderedAndProject" in plan(job(spark, sf001))


def test_name_lookup_filters_patients_at_the_scan(spark, sf001):
    for job in (H.longest_procedures_job, H.top_readmitted_patients_job, H.costliest_procedures_job):
        text = plan(job(spark, sf001))
        assert "In(id, [" in text


def test_no_python_in_hospital_plans(spark, sf001):
    for name in dir(H):
        if name.endswith("_job") and name not in ("hospital_parquet_ingest_job", "hospital_catalog_register_job"):
            text = plan(getattr(H, name)(spark, sf001))
            assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_pushed_filters_reach_the_scan(spark, sf001):
    text = plan(H.claims_for_year_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(start_time), StringStartsWith(start_time,2022)]" in text


def test_command_line_lists_and_runs_jobs(spark, sf001, tmp_path, capsys):
    from tessera.__main__ import jobs, main

    assert {"costliest_procedures", "knn_classify", "run_speedup"} <= set(jobs())
    assert main(["list"]) == 0
    assert "readmitted_patients" in capsys.readouterr().out
    out = str(tmp_path / "speedup")
    assert main(["run_speedup", sf001, "--out", out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() == 1
