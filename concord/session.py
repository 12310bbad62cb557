"""Session helpers: the shared work folder and a local session for tests.

Jobs that store tables (layers, history, archives, streams) write under the
folder the cluster names in ``spark.checkpoint.dir``. The same folder holds
RDD checkpoints that cut long lineage in iterative jobs. Only a local-mode
session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CONF_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(_CONF_KEY, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir``; when it is unset and the session runs in
    local mode, a scratch folder is made and registered. On a cluster the
    setting is required, since a machine-local folder is invisible to other
    executors.
    """
    configured = _configured_dir(spark)
    if configured is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a shared folder; a cluster cannot use a machine-local one")
        configured = tempfile.mkdtemp(prefix="concord-")
        spark.conf.set(_CONF_KEY, configured)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured.rstrip("/") + "/rdd")
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/concord/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the test-suite and benchmarks use it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("concord")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
