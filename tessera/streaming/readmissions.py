"""Keeping the number of readmissions current while encounters arrive in any order.

Each patient has keyed state: the stays of every year, and per year the latest stop and the
number of readmissions. A batch reads and changes the years that its encounters fall into, and
later ones only while a late stop still reaches into them. What a batch adds to the totals is
written as one row, so the totals are a sum over few rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from tessera.functions import epoch_seconds

DAY = 86400
YEAR = 366 * DAY

STAYS = "starts array<bigint>, ids array<string>, stops array<bigint>"
YEARS = "years array<bigint>, latest array<bigint>, readmissions array<bigint>"
CHANGES = "patients bigint, readmissions bigint, batch bigint"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def judge(stays: list[tuple], before: int | None, days: int) -> tuple[int | None, int]:
    """The latest stop and the number of readmissions among ``stays`` (``start, id, stop``).

    ``before`` is the latest stop of the patient's earlier stays. A stay is a readmission if it
    starts from 0 to ``days`` days after the latest stop of all stays before it."""
    latest, readmissions = before, 0
    for start, _, stop in sorted(stays, key=lambda stay: stay[:2]):
        readmissions += latest is not None and 0 <= start - latest <= days * DAY
        if stop is not None and (latest is None or stop > latest):
            latest = stop
    return latest, readmissions


class ReadmissionState(StatefulProcessor):
    """Turns a patient's new encounters into the change of the totals."""

    def __init__(self, days: int):
        self.days = days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stays = handle.getMapState("stays", "year bigint", STAYS)
        self.years = handle.getValueState("years", YEARS)

    def _stays(self, year: int) -> list[tuple]:
        known = self.stays.getValue((year,))
        return list(zip(*known, strict=True)) if known else []

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived: dict[int, dict[str, tuple]] = {}
        for row in rows:
            arrived.setdefault(row.start // YEAR, {})[row.id] = (row.start, row.id, row.stop)
        known = self.years.get() if self.years.exists() else None
        # per year: the latest stop up to its end, and its readmissions
        years = {year: (latest, count) for year, latest, count in zip(*known, strict=True)} if known else {}
        total = sum(count for _, count in years.values())

        carried, changed = None, False
        for year in sorted({*years, *arrived}):
            before = years.get(year)
            if year in arrived or changed:
                stays = self._stays(year)
                ids = {stay[1] for stay in stays}
                new = [stay for id, stay in arrived.get(year, {}).items() if id not in ids]
                if new:
                    stays += new
                    self.stays.updateValue((year,), tuple(map(list, zip(*stays, strict=True))))
                years[year] = judge(stays, carried, self.days)
                changed = before is None or years[year][0] != before[0]
            carried = years[year][0]
        self.years.update(([*years], [latest for latest, _ in years.values()], [count for _, count in years.values()]))
        now = sum(count for _, count in years.values())
        if now != total:
            yield Row(patients=int(now > 0) - int(total > 0), readmissions=now - total)


def readmissions_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    state_dir: str,
    days: int = 30,
    files_per_batch: int = 1,
    wait: bool = True,
):
    """Track readmissions within ``days`` days while encounters arrive, late ones included.

    Repeated encounters count once, whenever they arrive. A batch that is run again after a
    restart replaces its own row of changes. State is kept by RocksDB, on the executors' disks
    and in ``checkpoint_dir``, so it may outgrow memory. ``readmission_totals`` gives the
    current figures."""
    spark.createDataFrame([], CHANGES).write.mode("append").partitionBy("batch").parquet(state_dir)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    stays = rows.select("id", "patient", epoch_seconds("start_time").alias("start"), epoch_seconds("stop_time").alias("stop"))
    changes = stays.where("patient is not null and start is not null").groupBy("patient").transformWithState(
        ReadmissionState(days), "patients bigint, readmissions bigint", "Update", "None"
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        total = batch.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("patients", "readmissions")))
        total.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    earlier = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        query = writer.queryName("readmissions").trigger(availableNow=True).start()
    finally:
        spark.conf.set(PROVIDER, earlier)
    if wait:
        query.awaitTermination()
    return query


def readmission_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Patients with at least one readmission and all readmissions, as of the last batch."""
    changes = spark.read.schema(CHANGES).parquet(state_dir)
    return changes.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("patients", "readmissions")))
