"""Where jobs keep what they write, and the session settings they rely on.

Jobs write intermediate and final tables under one shared folder. On a cluster that
folder must be visible to every executor, so it is taken from the session's
``spark.checkpoint.dir`` (or ``burstscope.work.dir`` when set). A local session with
neither gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "burstscope.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints and job output."""
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="burstscope-")
        spark.conf.set(WORK_DIR_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keep a directory the session already names."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = _join(shared_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<shared>/burstscope/<name>/<uuid>``."""
    return _join(shared_root(spark), "burstscope", name, uuid.uuid4().hex)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def join_path(root: str, *parts: str) -> str:
    """Join folder names under a local or URI root."""
    return _join(root, *parts)


_SHIPPED_CONF = "burstscope.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Operators that run Python on executors (Arrow batches, grouped state) need the
    package there. A zip of it is added with ``addPyFile``, which Spark copies to
    every executor; a deployment that already installs the package on executors
    loses nothing.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    root = shared_root(spark)
    # The archive is built by the Python process, so it needs a plain path; Spark
    # then serves it to the executors.
    folder = _join(root, "burstscope", "pyfiles", uuid.uuid4().hex) if "://" not in root else tempfile.mkdtemp()
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "burstscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, archive)
