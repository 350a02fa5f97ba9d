"""Session and shared-folder helpers.

Jobs that must cut lineage or store tables write to the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent (a
laptop or a test) do we create a private folder and register it as the
checkpoint directory, so that the same code runs unchanged on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import pathlib
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_FALLBACK_ROOT: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "burdenkit", driver_memory: str = "8g") -> SparkSession:
    """A session tuned for the jobs of this package (AQE on, UI off, UTC).

    The number of shuffle partitions is the cluster's choice unless one is given.
    """
    builder = SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` from the session, or else the folder that
    ``setCheckpointDir`` was given at run time. If neither is set, a local
    session gets a private folder, registered once per Spark context; a cluster
    must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = id(sc)
    current = sc.getCheckpointDir()
    if current is not None and key not in _FALLBACK_ROOT:
        return current.rstrip("/")
    if current is None and re.match(r"local(\[|$)", sc.master) is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                           "a machine-local folder is not visible to every executor")
    if key not in _FALLBACK_ROOT:
        root = tempfile.mkdtemp(prefix="burdenkit-")
        _FALLBACK_ROOT[key] = root
        sc.setCheckpointDir(root + "/checkpoints")
    return _FALLBACK_ROOT[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/burdenkit/{job}/run-{uuid.uuid4().hex[:12]}"


def code_digest() -> str:
    """A digest of this package's source files: results stored by other code are not taken for this code's."""
    digest, package_dir = hashlib.sha256(), pathlib.Path(__file__).parent
    for path in sorted(package_dir.rglob("*.py")):
        digest.update(str(path.relative_to(package_dir)).encode() + path.read_bytes())
    return digest.hexdigest()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python on executors (pandas UDFs, ``mapInPandas``) need
    the package there. Deployments usually pass it with ``--py-files``; this
    does the same at run time, once per Spark context: it zips the package into
    a temporary file on the driver, which ``addPyFile`` sends to the executors.
    """

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    handle, local = tempfile.mkstemp(prefix="burdenkit-code-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(local, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(local)
    _SHIPPED.add(id(sc))


def materialize(df, label: str = "stage"):
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan only once
    (an RDD checkpoint runs it a second time to write), and a lost executor
    costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/burdenkit/stages/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
