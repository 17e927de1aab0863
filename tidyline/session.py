"""Session settings and the shared working folder.

Jobs that materialise tables (refined layers, link tables, document
collections, change sets) write them below one *workspace* folder. On a
cluster that folder must be shared storage, so it is taken from the
session: ``spark.tidyline.workspace`` when set, otherwise the folder named by
``spark.checkpoint.dir``. Only a local-mode session without either setting
gets a fresh folder of its own.

Every run of a job writes into a new folder and never deletes or overwrites
an existing one; a stable name (``refined.genre``) is a catalog view that is
re-pointed at the newest folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tidyline.workspace"

# Settings a batch session of this library runs best with. Adaptive query
# execution re-plans joins from real shuffle sizes (turning a shuffle join into a
# broadcast only when the measured side is small) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "tidyline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        base = checkpoint.rstrip("/") + "/tidyline"
    elif _is_local(spark):
        base = tempfile.mkdtemp(prefix="tidyline-")
    else:
        raise RuntimeError(
            "Set spark.checkpoint.dir or spark.tidyline.workspace to a shared folder; "
            "a cluster cannot use a machine-local temporary folder.")
    spark.conf.set(WORKSPACE_CONF, base)
    return base


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder below the workspace for one run of one job."""
    return "/".join([workspace(spark), *parts, uuid.uuid4().hex])


def catalog_location(spark: SparkSession, namespace: str) -> str:
    """Folder of a catalog namespace (it holds view definitions only)."""
    return "/".join([workspace(spark), "catalog", f"{namespace}.db"])

