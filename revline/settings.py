"""Business parameters shared by every layer, and the Spark session helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The "as of" instant that replaces the wall clock: rows dated after it are
# future rows, and open deals age up to its date.
DEFAULT_AS_OF = "2025-03-01 00:00:00"

# Default rep roster: owner ids 1..16 named "Rep <id>".
DEFAULT_ROSTER = tuple((i, f"Rep {i}") for i in range(1, 17))


def as_of_literal(as_of: str = DEFAULT_AS_OF) -> Column:
    """The as_of instant as a zone-less timestamp literal.

    Casting the ISO text keeps the value free of the session time zone, which a
    Python ``datetime`` literal would pick up.
    """
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str = DEFAULT_AS_OF) -> Column:
    return F.lit(as_of).cast("timestamp_ntz").cast("date")


def build_session(master: str = "local[*]", app_name: str = "revline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for the warehouse jobs.

    AQE coalesces the small shuffles of dimension rollups and splits skewed
    join partitions; the session zone is UTC so that date truncation of the
    zone-less timestamps is stable.  ``shuffle_partitions`` should follow the data
    size; unset, the cluster's own setting holds.  Streams keep their state in
    RocksDB, outside the heap.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local-mode session without one gets a private scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revline-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df):
    """Write a DataFrame once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, in one pass over the
    plan, and later reads get column pruning and statistics.  The folder is
    the session's reliable checkpoint folder, so it is shared on a cluster.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/revline-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)
