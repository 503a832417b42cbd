"""Session construction and the shared work folder.

Jobs that write intermediate tables (merge targets, ledgers, stream
checkpoints) put them under the cluster's shared checkpoint folder, read from
the session as ``spark.checkpoint.dir``. Each run takes a fresh sub-folder so
that concurrent or repeated runs never overwrite one another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


MIB = 1024 * 1024

# Bytes of input per task that keep a shuffle partition well inside executor
# memory while leaving few enough tasks for the scheduler.
TARGET_PARTITION_BYTES = 256 * MIB


def sizing_for(input_bytes: int, cores: int,
               target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for a job reading ``input_bytes`` on ``cores`` task slots.

    Scans split files into ``target_partition_bytes`` pieces. The shuffle
    starts with enough partitions for that size (at least two waves of the
    cores) and AQE coalesces the ones that turn out small. A partition over
    five times the median and above the advisory size is treated as skewed
    and split in joins. Broadcasts stay behind a fixed 64 MiB limit whatever
    the input size.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 * MIB),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
    }


def build_session(app_name: str = "millrace", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library's plans assume.

    AQE re-plans joins and coalesces partitions at run time and splits skewed
    join partitions; the session time zone is UTC so that zone-less
    timestamps keep their wall-clock values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session in local mode without the setting gets a fresh temporary folder,
    since there every task runs on the one machine. Any other session without
    it raises: a machine-local fallback would break on a cluster, where every
    executor must see the same files.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="millrace-ckpt-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/millrace/{name}/{uuid.uuid4().hex}"
