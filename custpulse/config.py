"""Session settings and shared working folders.

Jobs that persist intermediate results (checkpoints, staged outputs, stream
progress) write below one shared root.  On a cluster that root is the folder
named by ``spark.checkpoint.dir``: it must be shared storage so that a lost
executor or a restarted driver can pick the work up again.  Only a local
session (tests, laptops) may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry.  AQE re-plans joins and
# coalesces small shuffle partitions at run time; skew-join handling splits
# oversized partitions of hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # State of streaming queries, where they keep any, lives in
    # RocksDB on local disk with checkpointed changes, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "custpulse", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def choose_checkpoint_root(configured: str | None, context_dir: str | None, is_local: bool) -> str | None:
    """The folder to use: the configured one, else the context's, else None.

    None means "make a temporary one", which only a local session may do.
    """
    if configured:
        return configured.rstrip("/")
    if context_dir:
        return context_dir.rstrip("/")
    if not is_local:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working outputs.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the SparkContext).  When neither is set and the session is
    local, a fresh temporary folder is registered as the context's checkpoint
    directory; on a cluster an unset value is an error, because a
    machine-local folder would not survive executor loss.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = choose_checkpoint_root(spark.conf.get("spark.checkpoint.dir", None), context_dir,
                                  _is_local(spark))
    if root is None:
        root = tempfile.mkdtemp(prefix="custpulse-ckpt-")
    if context_dir is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/custpulse/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder a job keeps below the checkpoint root for one folder of tables.

    It is the same on every run: exports replace the earlier ones, streams go on
    where they stopped, and later jobs find the output.  Other tables have another folder.
    """
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/custpulse/{tables}/{name}"
