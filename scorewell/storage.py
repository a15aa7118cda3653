"""Where jobs keep the files they write.

Stored tables live under the session's warehouse folder (``spark.sql.warehouse.dir``) and scratch
state such as streaming checkpoints lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Both are read from the session; a checkpoint folder is only chosen here
when the session names none, and then it is placed inside the warehouse folder, never in a
machine-local temporary directory.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs rely on: adaptive execution re-plans joins with measured sizes (runtime
# broadcasts in upserts and upload checks) and splits skewed partitions of large joins.
RELIED_ON_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set on the SparkContext if it was unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not configured:
        configured = f"{warehouse_root(spark)}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/scorewell/{purpose}/{uuid.uuid4().hex}"


def unsuitable_settings(spark: SparkSession) -> dict[str, str]:
    """Settings of the session that differ from what the jobs rely on, with their current values."""
    found = {}
    for key, wanted in RELIED_ON_SETTINGS.items():
        value = spark.conf.get(key, wanted)
        if str(value).lower() != wanted:
            found[key] = value
    for key, value in found.items():
        log.warning("%s is %s; the jobs expect %s", key, value, RELIED_ON_SETTINGS[key])
    return found
