"""Small hand-made hospital rows for edge-case tests. All values are made up."""

from __future__ import annotations

from tessera.sources.schemas import HOSPITAL


def rows(spark, table: str, records: list[dict]):
    schema = HOSPITAL[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def encounter(id, start, stop=None, patient="p1", cls="ambulatory", claim=None, coverage=None, payer=None, org="o1"):
    return {
        "id": id, "start_time": start, "stop_time": stop, "patient": patient, "organization": org, "payer": payer,
        "encounterclass": cls, "code": "c", "description": "d", "total_claim_cost": claim, "payer_coverage": coverage,
    }
