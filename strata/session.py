"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Tables are written far more often than a processor is short of work.
    "spark.sql.parquet.compression.codec": "zstd",
    # A task that writes few folders keeps them all open instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Streams that remember every key keep that state on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch stores what it changed in that state, not all of it.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC clock, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "strata", **conf: str) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there. On a local master
    with no setting, a fresh temporary folder is configured; on a cluster the
    setting is required because executors must all see the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the OS can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or path.startswith("/") or "://" not in path


def ensure_local_dir(path: str) -> str:
    p = local_path(path)
    os.makedirs(p, exist_ok=True)
    return p


def ship_library(spark: SparkSession, package: str = "strata") -> None:
    """Make a package importable by the Python workers of a local session.

    Workers run the pandas UDFs and ``mapInPandas``/``mapInArrow`` functions
    of this package. On a cluster ship it with ``--py-files`` or install it;
    locally the package folder is zipped once into the shared folder and
    added with ``addPyFile``.
    """
    sc = spark.sparkContext
    flag = f"spark.strata.shipped.{package}"
    if not sc.master.startswith("local") or spark.conf.get(flag, "") == sc.applicationId:
        return
    import importlib.util
    import zipfile

    spec = importlib.util.find_spec(package)
    if spec is None or not spec.submodule_search_locations:
        return
    package_dir = list(spec.submodule_search_locations)[0]
    parent = os.path.dirname(package_dir)
    target = ensure_local_dir(f"{shared_root(spark)}/strata-lib-{uuid.uuid4().hex[:8]}")
    archive = os.path.join(target, f"{package}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    spark.conf.set(flag, sc.applicationId)
