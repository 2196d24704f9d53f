"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Version of the stored-table layout; a new layout gets new folders instead of
# reading (or rewriting) tables written in an older one.
STORE_LAYOUT = "layout-5"


def build_session(master: str | None = None, app_name: str = "marketlens", **conf: str) -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE, no UI.

    On a cluster ``master`` is left to ``spark-submit``; extra settings are
    passed as keyword arguments with dots written as underscores.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    for key, value in conf.items():
        defaults[key.replace("_", ".")] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one, since executors can be lost and stored tables
    and checkpoints have to outlive them.  Only a local session without the
    setting gets a fresh private folder, which is then recorded in the
    session so every later call agrees.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="marketlens-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def storage_for(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for stored tables derived from the tables in ``data_dir``.

    Jobs over the same input share their stores, so reruns are idempotent
    against what an earlier run wrote; other inputs never mix with them.
    """
    # A path with a scheme is absolute; only a local one depends on the current folder.
    source = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "marketlens", STORE_LAYOUT, tag, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return its folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run's intermediate table."""
    import uuid

    return "/".join([checkpoint_root(spark), "marketlens", "scratch", uuid.uuid4().hex, name])


PACKAGE_FILE = "marketlens.zip"


def ship_python_package(spark: SparkSession) -> None:
    """Make ``marketlens`` importable in Python workers, once per Spark application.

    Operators that run pandas code on executors refer to functions of this
    package.  When it is not installed on the cluster, a zip of it is added
    with ``addPyFile``, the mechanism ``spark-submit --py-files`` uses.  All
    sessions of an application share its files, also those in which streams
    run their batches, and a cluster refuses a second file of the same name.
    """
    import zipfile

    if any(path.endswith("/" + PACKAGE_FILE) for path in spark.sparkContext.listFiles):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        local_root = tempfile.mkdtemp(prefix="marketlens-pyfiles-")
    target_dir = os.path.join(local_root, "marketlens", "pyfiles", uuid_hex())
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, PACKAGE_FILE)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)


def uuid_hex() -> str:
    import uuid

    return uuid.uuid4().hex
