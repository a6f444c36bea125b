"""Storage zones: where each stage's tables, summaries and models go.

A zone root is any Hadoop-compatible URI (``file:``, ``hdfs:``, ``s3a:`` ...).
Jobs that store results take a :class:`Zones`; :func:`zones_for` picks the
root from the session so that a cluster writes to its shared folder:

1. ``tarmac.zones.root`` if the session sets it;
2. otherwise a ``tarmac`` folder under ``spark.checkpoint.dir``;
3. otherwise, in local mode only, a fresh temporary folder (also made the
   session's checkpoint folder). On a cluster an unset location is an error,
   because a machine-local folder is not visible to the executors.

Every run writes below its own ``run-<id>`` folder, so reruns never clobber
one another.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

ZONE_NAMES = ("raw", "processed", "output", "models", "quarantine", "landing", "checkpoints")


@dataclass(frozen=True)
class Zones:
    root: str

    def uri(self, zone: str, name: str = "") -> str:
        base = f"{self.root.rstrip('/')}/{zone}"
        return f"{base}/{name}" if name else base

    def run(self, label: str) -> "Zones":
        """A child root for one run of a job."""
        return Zones(f"{self.root.rstrip('/')}/{label}/run-{uuid.uuid4().hex[:12]}")


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set up in local mode when absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="tarmac-")
    sc.setCheckpointDir(f"file://{local}/checkpoints")
    return f"file://{local}/checkpoints"


def zones_for(spark: SparkSession, label: str) -> Zones:
    """Zones for one run of job ``label`` (see module docstring)."""
    root = _conf(spark, "tarmac.zones.root")
    if root is None:
        root = checkpoint_root(spark).rstrip("/") + "/tarmac"
    return Zones(root).run(label)
