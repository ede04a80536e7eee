"""Session helpers: a tuned SparkSession and a place for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. ANSI mode makes bad casts fail loudly; the
#: session zone is UTC so ``timestamp_ntz`` values never shift; adaptive
#: execution coalesces small shuffles, splits skewed join partitions and turns
#: joins into broadcasts only once the runtime size of a side is known.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "adpulse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the warehouse settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name).config("spark.log.level", "ERROR")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and Spark runs in local mode, a private temporary
    folder is created and registered; on a cluster an unset setting is an
    error, because a machine-local folder would not be visible to executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="adpulse-ckpt-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return spark.sparkContext.getCheckpointDir() or local_dir
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def _root_of(checkpoint_dir: str) -> str:
    """Folder that holds the checkpoint directory Spark created."""
    path = checkpoint_dir.rstrip("/")
    return path.rsplit("/", 1)[0] if "/" in path else path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder next to the session's checkpoints.

    Jobs that must write tables but were not given a warehouse location use
    this; the name is new for every call so runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or _root_of(checkpoint_root(spark))
    return f"{base.rstrip('/')}/adpulse-{label}-{uuid.uuid4().hex[:12]}"


#: Most compressed bytes that one task reads from files or from a shuffle under :func:`small_tasks`.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 1024 * 1024}


@contextmanager
def small_tasks(spark: SparkSession):
    """Run jobs with at most a million or so feed lines per task, restoring the settings after.

    Spark sizes tasks by compressed bytes. Delivered lines compress to a few bytes each, so its usual
    sizes would put many millions of them in the memory of one task. Smaller sizes in force are kept.
    """
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    before = {key: spark.conf.get(key) for key in TASK_BYTES}
    for key, most in TASK_BYTES.items():
        spark.conf.set(key, str(min(most, size(before[key]))))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame) -> DataFrame:
    """Write one pass of an iterative job beside the checkpoints and read it back.

    Unlike a checkpointed DataFrame, which keeps the constraints that Spark has
    derived, the table starts afresh, so planning does not slow down from pass to pass.
    """
    folder = new_work_dir(df.sparkSession, "pass")
    with small_tasks(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset (any file system scheme)."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
