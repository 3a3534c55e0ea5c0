"""Run folders under the cluster's shared checkpoint directory.

Intermediate and published tables are written below the folder the session
names in `spark.checkpoint.dir`, which on a cluster is shared storage that
every executor can reach. Each run writes into a fresh folder, so a failed
run never touches the output of an earlier one.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Longest Java method that the JVM compiles to machine code; Spark's own limit for the code of one stage is much higher.
COMPILED_METHOD_BYTES = "8000"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When none is configured and Spark runs in local mode, a fresh local folder
    is set; on a cluster a missing setting is an error, because a machine-local
    folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="fabyield-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for fabyield runs")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/fabyield/{purpose}/{stamp}-{uuid.uuid4().hex[:10]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with these settings for a while."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def compiled_expressions(spark: SparkSession):
    """For queries with many expressions per row: Spark splits their code into methods that the JVM compiles.

    By default it puts them into one long method, which the JVM interprets, several times slower.
    """
    return settings(spark, {"spark.sql.codegen.hugeMethodLimit": COMPILED_METHOD_BYTES})
