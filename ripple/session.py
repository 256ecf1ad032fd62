"""Session helpers: a well-configured SparkSession and the shared work folder.

Jobs that cut lineage (iterative PageRank) or write intermediate tables need a
folder that every executor can reach.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; this module only reads it.  Callers
that run locally (tests, a laptop) may pass ``checkpoint_dir`` to
:func:`build_session`, which sets it only where the session has none.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

# Settings every session of this library wants: UTC session time, adaptive
# execution with skew handling, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state grows with the number of keys, so it is kept on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ripple",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    ``checkpoint_dir`` is applied only when the session has no checkpoint
    folder yet; a cluster's own setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and intermediate tables.

    Reads the context's checkpoint directory, falling back to the
    ``spark.checkpoint.dir`` setting.  A session in local mode, where the
    local disk is the only storage there is, gets a fresh folder of its own
    when neither is set.  A cluster session without the setting raises when
    ``required``, rather than using one machine's disk.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if not folder and required and sc.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="ripple-checkpoints-")
            _log.warning("local session without spark.checkpoint.dir; using %s", folder)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and required:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for ``name``.

    Used by the table-folder entry points to place the outputs a job must
    write when the caller gives no explicit location.
    """
    root = checkpoint_folder(spark).rstrip("/")
    return f"{root}/ripple-work/{name}-{uuid.uuid4().hex[:12]}"
