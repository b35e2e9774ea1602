"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clocks, adaptive execution with skew
# handling, checkpointed copies removed once unreferenced, and no web UI.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "streamtally", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def stream_session(spark: SparkSession, streams: int = 1) -> SparkSession:
    """A session of the same application for stateful streams, ``streams`` of them side by side.

    In every micro-batch a stream commits one state store per shuffle
    partition, however little it holds.  So each stream gets as many as its
    share of the cores can work on at once.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    share = -(-spark.sparkContext.defaultParallelism // streams)
    session.conf.set("spark.sql.shuffle.partitions", min(share, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return session


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without either gets a fresh temporary
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows out by ``keys`` before copies among them are dropped.

    Few rows have copies.  Looking for them before a shuffle would fill a task's
    memory with a whole input split and hardly shorten it.  Narrow rows compress
    well and would also outgrow it if partitions were merged by their size on disk,
    so the session's number of shuffle partitions is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df):
    """Write ``df`` to the shared folder once and continue from the written copy.

    Used where a job reads the same derived table several times: the copy is
    computed once, survives lost executors, and cuts the lineage.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
