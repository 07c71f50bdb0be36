"""Session settings and durable intermediate storage.

Jobs that need a stable intermediate (a customer table that several ranking
passes read, a model's training rows) write it as Parquet under the shared
folder named by ``spark.checkpoint.dir``.  That cuts lineage, so a lost
executor never forces a recomputation from raw lines, and every later read is
an ordinary Parquet scan with pushdown.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: naive timestamps are shown without a zone
# shift, adaptive execution re-plans joins and coalesces small partitions,
# and skewed join partitions (one wholesale account holds about a tenth of
# all lines) are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    Taken from the running SparkContext's checkpoint directory, which Spark
    fills from ``spark.checkpoint.dir``.  A session in local mode that names
    none gets a new temporary folder; a cluster must name one, because its
    executors do not see each other's disks.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder for "
                "intermediate tables")
        path = tempfile.mkdtemp(prefix="ledgerlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one stage output."""
    return f"{shared_dir(spark)}/ledgerlens/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Used where several actions read the same derived table: they then scan
    the stored rows instead of recomputing the upstream plan, and the lineage
    is cut so executor loss cannot trigger a recomputation from raw input.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Needed only where the package is not installed on the executors: the
    package is zipped into the shared folder (when it is a mounted path) and
    added with ``addPyFile``.  Done once per SparkContext.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    marker = "spark.ledgerlens.shipped"
    if sc.getLocalProperty(marker) == "1" or getattr(sc, "_ledgerlens_shipped", False):
        return
    root = shared_dir(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        raise RuntimeError("install ledgerlens on the executors; cannot stage it to " + root)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local_root, f"ledgerlens-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._ledgerlens_shipped = True
