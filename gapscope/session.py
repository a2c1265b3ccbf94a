"""Spark session defaults and the shared directory for checkpoints and default output locations."""

from __future__ import annotations

import os
import posixpath
import tempfile
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# TCP delayed ACKs add about 40 ms to every Python task, and fitting a model takes hundreds of passes. Unix domain
# sockets need a short temporary path, which cluster containers may not have, so enable them only in local mode.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also accept a user-provided session."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and _is_local(master) else {}
    )
    builder = SparkSession.builder.appName("gapscope").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and posixpath.dirname(current_dir).endswith(
                posixpath.normpath(urlsplit(configured_dir).path)
            )
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gapscope-"))
    return sc.getCheckpointDir()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
