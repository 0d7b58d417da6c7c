"""Session set-up and shared storage locations.

Every job in this package computes times in UTC, so the session time zone is
pinned to UTC before any timestamp expression is built.  Jobs that persist
intermediate tables write them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); on a local session without one, a private
temporary folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "featurekit",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
    partition_bytes: int = 128 * 1024 * 1024,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    AQE is on so that shuffle partition counts, join strategies and skewed
    partitions are re-planned from runtime sizes.  Generated methods are
    capped at the JVM's JIT limit (8000 bytes of bytecode): wider stages,
    such as the 41-column staging projection, run faster as compiled
    per-expression code than as one huge method the JIT refuses to compile.
    The UI is off: batch jobs need no web server.

    Partition sizing: scans split input into ``partition_bytes`` pieces.  On
    a large cluster set ``shuffle_partitions`` high (input bytes /
    ``partition_bytes``, e.g. tens of thousands for tens of terabytes) and
    let AQE coalesce small shuffle partitions (towards its advisory size),
    so no shuffle partition outgrows an executor's memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", str(partition_bytes))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all feature times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local session without one gets a fresh
    private folder; a cluster session without one is a configuration error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="featurekit-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
