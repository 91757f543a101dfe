"""Session construction and the storage locations jobs write to.

Jobs never invent machine-local folders.  Durable output goes under the
*storage root*: the ``spark.forkcast.storage`` setting when present, else a
``forkcast`` folder in the session's SQL warehouse.  Streaming checkpoints go
under the session's checkpoint folder (``spark.checkpoint.dir``); a folder is
only chosen here when the session has none.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from forkcast import __version__

STORAGE_CONF = "spark.forkcast.storage"


def build_session(master: str | None = None, app: str = "forkcast", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job assumes: UTC clock, AQE, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs publish."""
    root = spark.conf.get(STORAGE_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/forkcast"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, choosing one under the storage root only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or storage_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def input_tag(*parts: str) -> str:
    """A short stable tag for a set of inputs, used to key job folders by what they read.

    The library version is part of the tag, so state written by one version
    (committed runs, saved models, stream checkpoints) is never resumed by another.
    """
    return hashlib.sha1("\x1f".join((__version__,) + parts).encode("utf-8")).hexdigest()[:12]


def new_attempt() -> str:
    """A fresh folder name for one write attempt; never reused, so nothing is overwritten."""
    return uuid.uuid4().hex
