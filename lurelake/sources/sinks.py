"""Table sinks: month-partitioned Parquet, idempotent appends and JSON lines.

Appends are keyed: rows whose key is already stored are left out (a left anti
join against the stored keys), so replaying a batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_month(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    return df.withColumn("month", F.date_format(F.col(ts_col), "yyyy-MM"))


def write_raw_archive(raw: DataFrame, path: str, mode: str = "append") -> None:
    """Archive raw events partitioned by event month, skipping stored ids."""
    append_new(raw, path, keys=("event_id",), partition_by=("month",), month_from="ts", mode=mode)


def stored_location(events: DataFrame) -> DataFrame:
    """Add the ``location`` point only when both coordinates are non-zero."""
    both = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    return events.withColumn(
        "location", F.when(both, F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    )


def write_events(events: DataFrame, path: str, mode: str = "append") -> None:
    """Store enriched events partitioned by event month, with their map point."""
    append_new(stored_location(events), path, keys=("event_id",), partition_by=("month",), month_from="ts", mode=mode)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Append alerts keyed by (event_id, rule_name): a replayed batch adds nothing."""
    append_new(alerts, path, keys=("event_id", "rule_name"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(
        not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath)
    )


def append_new(
    df: DataFrame,
    path: str,
    keys=("event_id",),
    partition_by=(),
    month_from: str | None = None,
    mode: str = "append",
) -> None:
    """Append rows whose key is not yet stored at ``path``."""
    spark = df.sparkSession
    out = with_month(df, month_from) if month_from else df
    if mode == "append" and _exists(spark, path):
        stored = spark.read.parquet(path).select(*keys).distinct()
        out = out.join(stored, list(keys), "left_anti")
    writer = out.write.mode("append" if mode == "append" else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, column: str = "payload") -> None:
    """Write one JSON text per row as plain text lines."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
