"""Session settings and shared storage locations.

Two settings matter for correctness:

* ``spark.sql.session.timeZone`` is pinned to UTC.  All stored times are
  wall-clock UTC without zone (``TIMESTAMP_NTZ``); date truncation and
  epoch conversion must not shift them.
* ``spark.sql.variant.allowDuplicateKeys`` is enabled so that a JSON object
  that repeats a key parses, keeping the last value, as the event feed's
  consumers do.  Without it such documents parse as NULL.

Work folders (written tables, checkpoints) live under the folder the cluster
names in ``spark.checkpoint.dir``.  A session that names none uses a folder in
its warehouse, which all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every operator of this package relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If
    neither is set, a folder in the warehouse is registered.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if conf_dir:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context appends a unique sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/marketlens-work"
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
