"""Session helpers: table loading and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, which is then recorded
    as the session's checkpoint directory; on a cluster the setting is required
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        context = None
    if context is not None:
        root = context.getCheckpointDir() or root
        if root and not context.getCheckpointDir():
            context.setCheckpointDir(root)
    if root:
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="basketlake-"))
    return context.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


MAX_SHUFFLE_PARTITIONS = 100_000


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of the widest shuffle (the receipt self-join output is a few times the
    input), but never fewer than three waves of tasks and never more than
    ``MAX_SHUFFLE_PARTITIONS`` (map statuses grow with maps x reducers; past
    that, larger partitions that spill are cheaper); adaptive execution then
    coalesces small partitions, converts joins to broadcasts only after
    measuring the small side, and splits skewed partitions. File splits match
    the partition size so scan tasks and shuffle tasks are alike. Streaming
    state (one row per receipt for the co-purchase job) goes to RocksDB so it
    can exceed executor memory.
    """
    widest_shuffle = 3 * input_bytes
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(3 * cores, -(-widest_shuffle // target_partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024**2),
        STATE_STORE: ROCKSDB,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
