"""Results that several jobs of one session share, kept until their input tables change."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_STATE: dict = {}
_KEY_LOCKS: dict = {}


def tables_version(spark: SparkSession, tables_dir: str) -> tuple:
    """Name, size and modification time of every file of a folder's tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def memo(spark: SparkSession, tables_dir: str, what: Hashable, build: Callable[[], Any]) -> Any:
    """Build a value once per session, version of the input tables and name.

    Builds of different names may run at the same time from several threads.
    """
    # The application id changes when a session is stopped and a new one started.
    key = (spark.sparkContext.applicationId, id(spark), os.path.abspath(tables_dir),
           hash(tables_version(spark, tables_dir)), what)
    with _LOCK:
        lock = _KEY_LOCKS.setdefault(key, threading.Lock())
    with lock:
        if key not in _STATE:
            _STATE[key] = build()
        return _STATE[key]
