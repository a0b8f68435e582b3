"""Session construction and the shared folders jobs write to.

Jobs never invent storage locations.  Lineage is cut, and intermediate or
final tables are written, under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a real cluster).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trialdesk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``spark.sql.shuffle.partitions`` to the data (about 128-256 MB of shuffle
    data per partition) and let adaptive execution coalesce small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the SparkContext (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting.  When neither is set, a local-mode
    session gets a new local folder; on a cluster this raises, because a
    machine-local folder is not visible to the executors.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: the local disk is the shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialdesk-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(e.g. --conf spark.checkpoint.dir=hdfs:///tmp/checkpoints)")


def shared_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/trialdesk-out/{uuid.uuid4().hex}/{name}"
