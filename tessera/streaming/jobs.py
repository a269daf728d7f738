"""Streaming jobs over folders of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions import nan_to_null, parse_utc, utc_year


def _source(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _replace_sink(sink_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_dir)

    return write


def _run(stream: DataFrame, sink, checkpoint_dir: str, mode: str, name: str, wait: bool):
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def encounters_per_year_stream(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, sink_dir: str, files_per_batch: int = 1, wait: bool = True
):
    """Keep encounter rows per UTC start year current. The state holds one count
    per year, so a late row still adds to its own year however late it arrives."""
    rows = _source(spark, source_dir, schema, files_per_batch)
    counts = (
        rows.select(parse_utc("start_time").alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy(utc_year("ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("encounters"))
    )
    return _run(counts, _replace_sink(sink_dir), checkpoint_dir, "complete", "encounters_per_year", wait)


def procedure_code_counts_stream(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, sink_dir: str, files_per_batch: int = 1, wait: bool = True
):
    """Keep rows and summed base cost per (code, description) current."""
    rows = _source(spark, source_dir, schema, files_per_batch)
    counts = rows.groupBy("code", "description").agg(
        F.count(F.lit(1)).alias("performed"), F.sum(nan_to_null("base_cost")).alias("total_base_cost")
    )
    return _run(counts, _replace_sink(sink_dir), checkpoint_dir, "complete", "procedure_code_counts", wait)


def run_outcome_counts_stream(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, sink_dir: str, files_per_batch: int = 1, wait: bool = True
):
    """Keep distinct, successful and failed run totals current. A repeated record
    (same test_id) is dropped by the de-duplication state even when it arrives
    in a much later batch."""
    rows = _source(spark, source_dir, schema, files_per_batch).dropDuplicates(["test_id"])
    counts = rows.agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count_if(F.col("success")).alias("successful_tests"),
        F.count_if(~F.col("success")).alias("failed_tests"),
    )
    return _run(counts, _replace_sink(sink_dir), checkpoint_dir, "complete", "run_outcome_counts", wait)
