"""Spark session and table access."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sensor_lines",
    "http_requests",
    "intel_lookups",
    "alert_acks",
    "token_registry",
    "geo_ranges",
    "c2_feed",
    "allowlist",
    "login_archive",
)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lurelake") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        # Hours, days and zone-less sensor times are all UTC.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder."""
    return f"{lasting_dir(spark, purpose)}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` under the cluster's shared checkpoint folder, the same in every run that shares it.

    The folder named by ``spark.checkpoint.dir`` is used when set; otherwise a
    local one is chosen and recorded in the session (the local-mode case).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="lurelake-ckpt-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return os.path.join(str(base).removeprefix("file:"), name)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Used where a job reads one intermediate result several times: the plan
    after this point starts from stored files, so nothing upstream is
    recomputed and a lost executor only costs re-reading the files.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
