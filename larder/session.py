"""Where jobs keep the tables they write.

Jobs write layer tables and streaming checkpoints under the shared folder the
cluster names in ``spark.checkpoint.dir``, so any executor can read them and a
lost executor never takes a table with it. Each run gets a fresh folder; the
library never deletes what it did not make.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session. Only a local-mode session without the setting gets
    a folder of its own, because there the driver's disk is the only disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="larder-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job; it is left in place afterwards."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/larder/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_date(as_of: dt.date | str | None) -> dt.date:
    """The load date of a run: the given day, else today, fixed once per run."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
