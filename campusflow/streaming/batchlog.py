"""An append-only, exactly-once log of micro-batch results.

Each micro-batch writes its result tables into a fresh attempt folder,
``<log>/batch=<id>/attempt-<uuid>/<table>``, then creates the marker
``<log>/batch=<id>.published`` naming that attempt.  Readers take only
marked attempts, so a batch that failed half-way is invisible, and a
replayed batch id whose marker exists is skipped.  Published batches are
deltas: the current version of a table is its base plus the deltas of all
published batches, which keeps each micro-batch's writes proportional to
the batch, not to the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campusflow.sources.snapshot import filesystem, path_exists, read_text, write_text


class BatchLog:
    """Published micro-batch results under ``location``.

    Markers never change once written, so they are read once and cached.
    ``compact`` folds the deltas of every published batch into one folder
    per table; later reads take the newest compaction plus the batches
    after it, so a long-running stream does not rescan every delta.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._markers: dict[str, dict] = {}

    def _marker(self, batch_id: int) -> str:
        return f"{self.location}/batch={batch_id:012d}.published"

    def is_published(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._marker(batch_id))

    def _read_markers(self, suffix: str) -> list[dict]:
        fs, jpath = filesystem(self.spark, self.location)
        if not fs.exists(jpath):
            return []
        found = []
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if name.endswith(suffix):
                if name not in self._markers:
                    self._markers[name] = json.loads(read_text(self.spark, f"{self.location}/{name}"))
                found.append(self._markers[name])
        return found

    def published(self) -> list[tuple[int, str, list[str]]]:
        """(batch id, attempt folder, tables) of every published batch, in batch order."""
        return sorted((m["batch_id"], m["attempt"], m["tables"]) for m in self._read_markers(".published"))

    def _compaction(self) -> dict | None:
        found = self._read_markers(".compacted")
        return max(found, key=lambda m: m["through"]) if found else None

    def publish(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        attempt = f"{self.location}/batch={batch_id:012d}/attempt-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
        write_text(
            self.spark,
            self._marker(batch_id),
            json.dumps({"batch_id": batch_id, "attempt": attempt, "tables": sorted(tables)}),
        )

    def _paths(self, name: str) -> list[str]:
        compaction = self._compaction()
        through = compaction["through"] if compaction else -1
        paths = [f"{compaction['folder']}/{name}"] if compaction and name in compaction["tables"] else []
        paths += [f"{a}/{name}" for b, a, tables in self.published() if b > through and name in tables]
        return paths

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Union of table ``name`` over all published batches (empty if none)."""
        paths = self._paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, schemas: dict[str, StructType]) -> None:
        """Fold every published batch into one folder per table, behind its own marker."""
        batches = self.published()
        if not batches:
            return
        through = batches[-1][0]
        folder = f"{self.location}/compacted-{through:012d}-{uuid.uuid4().hex[:12]}"
        tables = []
        for name, schema in schemas.items():
            if self._paths(name):
                self.read(name, schema).write.mode("errorifexists").parquet(f"{folder}/{name}")
                tables.append(name)
        write_text(
            self.spark,
            f"{self.location}/through={through:012d}.compacted",
            json.dumps({"through": through, "folder": folder, "tables": tables}),
        )


def stream_table(
    spark: SparkSession, location: str, table: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<location>/<table>*.parquet``, single files or folders of part files, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{location.rstrip('/')}/{table}*.parquet")


def run_to_end(
    source: DataFrame,
    work: str,
    handle: Callable[[DataFrame, int], dict[str, DataFrame]],
    compact: dict[str, StructType] | None = None,
    compact_every: int = 50,
    output_mode: str = "append",
    checkpoint: str | None = None,
) -> BatchLog:
    """Run ``handle`` on every micro-batch available now, exactly once per batch id.

    Progress is kept in ``checkpoint`` (default ``work/checkpoint``); results
    go to ``work/log``.
    Calling again with the same ``work`` resumes after the last batch.  With
    ``compact`` (table name -> schema), the log is compacted after every
    ``compact_every`` batches.  ``output_mode`` is that of the streaming
    query (``update`` for a streaming aggregation).
    """
    spark = source.sparkSession
    log = BatchLog(spark, f"{work}/log")

    def each(batch: DataFrame, batch_id: int) -> None:
        if log.is_published(batch_id):
            return
        log.publish(batch_id, handle(batch, batch_id))
        if compact and (batch_id + 1) % compact_every == 0 and not path_exists(
            spark, f"{log.location}/through={batch_id:012d}.compacted"
        ):
            log.compact(compact)

    query = (
        source.writeStream.outputMode(output_mode)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint or f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log
