"""Where jobs keep the files they write.

Jobs that write tables or cut lineage put their files under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting
(a test or a laptop run) gets a fresh private folder instead.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder that every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(base)
    return base


# Version of the on-disk layout of job folders (tables, checkpoints, stream state). A
# change of layout gets a new number, so a job never resumes from state it cannot read.
LAYOUT_VERSION = 4


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, so that a rerun replaces its output
    and a stream resumes from its checkpoint."""
    root = shared_root(spark)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/tillroll/layout{LAYOUT_VERSION}/{job}/{tag}"
