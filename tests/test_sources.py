import os

from pyspark.sql import functions as F

from tessera.sources.catalog import register_tables
from tessera.sources.hospital_csv import read_columns, read_table, read_table_guarded
from tessera.sources.ingest import ingest_hospital
from tessera.sources.runs_io import read_runs, write_report, write_snapshot
from tessera.tables import HOSPITAL_TABLES, read_table as read_parquet
from tests.compare import rows_of


def write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_positional_csv_with_bad_values(spark, tmp_path):
    # Made-up payer rows with a BOM, CRLF ends, a short row, an extra field and a bad number.
    text = "Id,NAME,ADDRESS,CITY,STATE_HEADQUARTERED,ZIP,PHONE\r\na1,\"x, y\",addr,city,st,02114,555\r\nb2,short\r\nc3,n,a,c,s,z,p,extra"
    write(str(tmp_path / "payers" / "p.csv"), text, "utf-8-sig")
    got = {r["id"]: r for r in read_table(spark, "payers", str(tmp_path / "payers")).collect()}
    assert got["a1"]["name"] == "x, y" and got["a1"]["zip"] == "02114"
    assert got["b2"]["address"] is None
    assert got["c3"]["phone"] == "p"
    orgs = "Id,NAME,ADDRESS,CITY,STATE,ZIP,LAT,LON\na1,n,a,c,s,z,oops,1.5\n"
    write(str(tmp_path / "orgs" / "o.csv"), orgs)
    row = read_table(spark, "organizations", str(tmp_path / "orgs")).first()
    assert row["lat"] is None and row["lon"] == 1.5


def test_unquoted_mode_splits_every_comma(spark, tmp_path):
    write(str(tmp_path / "p" / "p.csv"), 'Id,NAME,ADDRESS,CITY,STATE_HEADQUARTERED,ZIP,PHONE\na1,"x, y",3,c,s,z,p\n')
    row = read_table(spark, "payers", str(tmp_path / "p"), quoted=False).first()
    assert row["name"] == '"x' and row["address"] == ' y"'


def test_guarded_read_drops_headers_and_junk(spark, tmp_path):
    text = "Id,NAME,ADDRESS,CITY,STATE_HEADQUARTERED,ZIP,PHONE\nabc,n,,,,,\nABC,n,,,,,\nId,NAME,,,,,\n"
    write(str(tmp_path / "g" / "g.csv"), text)
    assert [r["id"] for r in read_table_guarded(spark, "payers", str(tmp_path / "g")).collect()] == ["abc"]


def test_named_columns_ignore_bom(spark, tmp_path):
    write(str(tmp_path / "n" / "e.csv"), "ID,ENCOUNTERCLASS,TOTAL_CLAIM_COST\r\n1,ambulatory,10.50\r\n2,,3", "utf-8-sig")
    df = read_columns(spark, str(tmp_path / "n"), ["ID", "TOTAL_CLAIM_COST"])
    assert df.columns == ["id", "total_claim_cost"]
    assert rows_of(df) == [("1", "10.50"), ("2", "3")]


def test_run_snapshots_round_trip(spark, sf001, tmp_path):
    runs = read_parquet(spark, sf001, "runs")
    expected = sorted(rows_of(runs), key=str)
    for fmt in ("csv", "json"):
        back = write_snapshot(runs, str(tmp_path), "20270110_120000", fmt)
        assert sorted(rows_of(back), key=str) == expected
        assert os.path.isdir(tmp_path / f"knn_results_20270110_120000.{fmt}")
        again = write_snapshot(runs, str(tmp_path), "20270110_120000", fmt)
        assert again.count() == runs.count()
    assert sorted(rows_of(read_runs(spark, str(tmp_path / "knn_results_latest.json"), "json")), key=str) == expected


def test_json_array_and_script_layout(spark, tmp_path):
    import json

    records = [{"data_file": "knn_6_1000.csv", "records": 1000, "block_size": "64MB", "num_reducers": 2,
                "num_mappers": 1, "execution_time": 0.31, "success": False, "file_size": 5},
               {"data_file": "knn_6_10000.csv", "records": 10000, "block_size": "64MB", "num_reducers": 4,
                "num_mappers": 1, "execution_time": 0.28, "success": False, "file_size": 5}]
    write(str(tmp_path / "s.json"), json.dumps(records, indent=2))
    df = read_runs(spark, str(tmp_path / "s.json"), "json", layout="script", json_array=True)
    got = [(r["test_id"], r["data_size"], r["execution_time_sec"], r["error"]) for r in df.orderBy("test_id").collect()]
    assert got == [(1, 1000, 0.31, None), (2, 10000, 0.28, None)]


def test_report(spark, sf001, tmp_path):
    runs = read_parquet(spark, sf001, "runs")
    r = write_report(runs, str(tmp_path), "20270110_120000").first()
    assert r["timestamp"] == "20270110_120000"
    assert r["test_parameters"]["block_sizes"] == ["64MB", "128MB", "256MB"]
    distinct = runs.dropDuplicates(["test_id"])
    assert r["summary"]["total_tests"] == distinct.count()
    assert r["summary"]["failed_tests"] == distinct.where(~F.col("success")).count()
    assert os.path.isdir(tmp_path / "knn_results_20270110_120000.json")


def test_catalog_is_idempotent(spark, sf001):
    first = sorted(rows_of(register_tables(spark, sf001, "tests_db")))
    second = sorted(rows_of(register_tables(spark, sf001, "tests_db")))
    assert first == second
    assert spark.table("tests_db.encounters").count() == read_parquet(spark, sf001, "encounters").count()


def test_ingest_rerun_has_no_duplicates(spark, root, tmp_path):
    tables = {n: read_parquet(spark, root, n) for n in HOSPITAL_TABLES}
    a = sorted(rows_of(ingest_hospital(spark, tables, str(tmp_path))))
    b = sorted(rows_of(ingest_hospital(spark, tables, str(tmp_path))))
    assert a == b
    for name, rows_in, written, quarantined in a:
        assert rows_in == written + quarantined
    typed = spark.read.parquet(str(tmp_path / "typed" / "encounters"))
    assert dict(typed.dtypes)["start_time"] == "timestamp"
