"""Fixed schemas of the hospital exports and run logs, in file column order."""

from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType


def _strings(*names: str, doubles: tuple[str, ...] = ()) -> StructType:
    return StructType([StructField(n, DoubleType() if n in doubles else StringType()) for n in names])


HOSPITAL = {
    "payers": _strings("id", "name", "address", "city", "state_headquartered", "zip", "phone"),
    "organizations": _strings("id", "name", "address", "city", "state", "zip", "lat", "lon", doubles=("lat", "lon")),
    "patients": _strings(
        "id", "birthdate", "deathdate", "prefix", "first", "last", "suffix", "maiden", "marital", "race",
        "ethnicity", "gender", "birthplace", "address", "city", "state", "county", "zip", "lat", "lon",
        doubles=("lat", "lon"),
    ),
    "encounters": _strings(
        "id", "start_time", "stop_time", "patient", "organization", "payer", "encounterclass", "code",
        "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
        "reasondescription",
        doubles=("base_encounter_cost", "total_claim_cost", "payer_coverage"),
    ),
    "procedures": _strings(
        "start_time", "stop_time", "patient", "encounter", "code", "description", "base_cost", "reasoncode",
        "reasondescription",
        doubles=("base_cost",),
    ),
}

# Guard per table: the column whose text tells data rows from junk, and its pattern.
GUARDS = {
    "payers": ("id", "^[0-9a-f]"),
    "organizations": ("id", "^[0-9a-f]"),
    "patients": ("id", "^[0-9a-f]"),
    "encounters": ("id", "^[0-9a-f]"),
    "procedures": ("start_time", "^[0-9]{4}-"),
}

# Columns holding ISO-8601 UTC times.
TIME_COLUMNS = {"encounters": ("start_time", "stop_time"), "procedures": ("start_time", "stop_time")}

RUNS = StructType(
    [
        StructField("test_id", LongType()),
        StructField("data_file", StringType()),
        StructField("data_size", LongType()),
        StructField("block_size", StringType()),
        StructField("block_size_bytes", LongType()),
        StructField("num_mappers", IntegerType()),
        StructField("num_reducers", IntegerType()),
        StructField("success", BooleanType()),
        StructField("execution_time_sec", DoubleType()),
        StructField("map_time_ms", LongType()),
        StructField("reduce_time_ms", LongType()),
        StructField("error", StringType()),
    ]
)

SCRIPT_RUNS = StructType(
    [
        StructField("data_file", StringType()),
        StructField("records", LongType()),
        StructField("file_size", LongType()),
        StructField("file_size_str", StringType()),
        StructField("block_size", StringType()),
        StructField("num_reducers", IntegerType()),
        StructField("num_mappers", LongType()),
        StructField("execution_time", DoubleType()),
        StructField("execution_time_str", StringType()),
        StructField("success", BooleanType()),
        StructField("result", StringType()),
        StructField("bytes_read", LongType()),
        StructField("bytes_written", LongType()),
        StructField("throughput_records_per_sec", DoubleType()),
        StructField("throughput_mb_per_sec", DoubleType()),
    ]
)
