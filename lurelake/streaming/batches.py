"""Tables that grow by one micro-batch at a time, all of them at once.

A micro-batch writes a folder of its own in every table, and a small record afterwards publishes them together.
Readers see only what is published, so a micro-batch that fails halfway leaves no trace, one that is replayed after it
was published adds nothing, and no stored file is ever changed.

An event can change after it is stored: a line without a time of its own takes that of its first delivery, which may be
read last.  The later micro-batch then stores the event again and names the older row in ``withdrawn``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTables:
    """The tables of one stream, each a folder under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def begin(self, batch: int) -> str | None:
        """A name for the folders of a micro-batch, or None if it is published already."""
        published = self._read("published")
        if published is not None and not published.where(F.col("batch") == batch).isEmpty():
            return None
        return f"{batch}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, rows: DataFrame, attempt: str, *partition_by: str) -> DataFrame:
        """Store the rows of one micro-batch and read them back, so that later steps work on what is stored."""
        path = f"{self.base}/{name}/attempt={attempt}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def write_all(self, tables: dict[str, DataFrame], attempt: str) -> dict[str, DataFrame]:
        """The same for several tables at once, so that the short ones don't keep the cluster waiting."""
        with ThreadPoolExecutor(8) as pool:
            written = {name: pool.submit(self.write, name, rows, attempt) for name, rows in tables.items()}
            return {name: rows.result() for name, rows in written.items()}

    def publish(self, batch: int, attempt: str) -> None:
        record = self.spark.createDataFrame([(batch, attempt)], "batch int, attempt string")
        record.coalesce(1).write.mode("append").parquet(f"{self.base}/published")

    def stored(self, name: str) -> DataFrame | None:
        """All published rows of a table with their ``batch``, or None if there are none yet."""
        rows, published = self._read(name), self._read("published")
        if rows is None or published is None:
            return None
        return rows.join(F.broadcast(published), "attempt").drop("attempt")

    def current(self, name: str) -> DataFrame | None:
        """The same without withdrawn rows, for tables with an ``event_id``."""
        rows, withdrawn = self.stored(name), self.stored("withdrawn")
        if rows is None or withdrawn is None:
            return rows
        return rows.join(withdrawn.select("event_id", F.col("stored_by").alias("batch")), ["event_id", "batch"], "left_anti")
