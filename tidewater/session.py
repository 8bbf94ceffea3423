"""Session settings and the shared state folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL settings the library relies on: UTC wall clocks, ANSI casts (so a bad
# plain cast fails loudly; the library itself only uses try_* casts) and
# adaptive execution for runtime join re-planning and skew splitting.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tidewater",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SQL_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables and cut lineage.

    It is the cluster's ``spark.checkpoint.dir``; the library never falls back
    to a machine-local folder, so a session without one is an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tidewater writes its tables under it")
    return root.rstrip("/")


# Largest table (in bytes of memory) the jobs broadcast to every executor;
# larger ones are joined with a shuffle instead.
BROADCAST_MAX_BYTES_SETTING = "tidewater.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 512 << 20


def row_bytes(df) -> int:
    """Estimated memory of one row in a broadcast hash table: entry, then about 40 bytes a text."""
    return 48 + sum(40 if f.dataType.typeName() == "string" else 8 for f in df.schema)


def fits_broadcast(spark: SparkSession, df, rows: int | None) -> bool:
    """Whether the known row count of ``df`` keeps it within the broadcast bound."""
    bound = int(spark.conf.get(BROADCAST_MAX_BYTES_SETTING, str(DEFAULT_BROADCAST_MAX_BYTES)))
    return rows is not None and rows * row_bytes(df) <= bound


def broadcast_if_small(spark: SparkSession, df, rows: int | None):
    """``broadcast(df)`` when its known row count keeps it within the bound, else ``df``."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if fits_broadcast(spark, df, rows) else df
