"""Session helpers: where jobs put their outputs, and temporary session settings.

Every job writes into a shared folder so that it survives the loss of an
executor and can be read back by any node.  That folder is the one the
cluster names in ``spark.checkpoint.dir``.  When a session has none (a
notebook or a test), a folder under the session's warehouse directory is
registered as the checkpoint directory instead.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_logmill_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, registering one if unset."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{_FALLBACK_SUBDIR}"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of the job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/logmill-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system its path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, in whatever file system its path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def require_new(spark: SparkSession, *paths: str) -> None:
    """Fail before any work is done if one of a job's output folders exists already."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder {path} exists already")


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set SQL settings for the duration of a block and restore the previous values.

    Setting names contain dots, so pass them as ``**{"spark.sql.x": "v"}``.
    """
    previous: dict[str, str | None] = {}
    for key, value in settings.items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application).

    Operators that run Python inside tasks call this, so executors need no separate
    installation.  The package is zipped on the driver and distributed by Spark.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _ship_lock:
        if app in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="logmill-pkg-"), "logmill.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _shipped.add(app)
