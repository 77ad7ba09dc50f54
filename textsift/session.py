"""Where jobs write their tables.

Jobs that must persist something (cleaned corpora, split assignments, model
bundles, streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``: a shared file system that every executor can reach
and that survives the loss of an executor.  The setting is read from the
session; it is an error to run such a job without it.

Each Python process gets its own run folder below that root, so a job never
overwrites or removes output that another run made.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_RUN_ID = uuid.uuid4().hex[:12]
_LOCK = threading.Lock()
_SHIPPED: set = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    In local mode (one machine) an unset setting falls back to a fresh
    temporary folder, which then becomes the session's checkpoint dir; on a
    cluster an unset setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        with _LOCK:
            root = spark.conf.get("spark.checkpoint.dir", None)
            if not root:
                root = tempfile.mkdtemp(prefix="textsift-checkpoints-")
                spark.conf.set("spark.checkpoint.dir", root)
                spark.sparkContext.setCheckpointDir(root)
    return root


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers (once per SparkContext).

    Jobs with Pandas UDFs run package functions inside Python workers; the
    package is zipped and added with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="textsift-code-")
        zip_path = os.path.join(out_dir, "textsift.zip")
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(zip_path)
        _SHIPPED.add(key)


def run_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A fresh folder for one job's output, below this run's folder for the input folder.

    Every call returns a new path, so running a job again never meets (or
    removes) the output of an earlier call.
    """
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark).rstrip('/')}/textsift-{_RUN_ID}/{key}/{job}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's RDD checkpoint dir at ``spark.checkpoint.dir`` if unset."""
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
