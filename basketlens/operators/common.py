"""Small building blocks shared by the operators.

``workspace`` resolves the shared folder that jobs write intermediate and
published tables to: the session's ``spark.checkpoint.dir``.  ``stored``
keeps an intermediate table there.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Rows that one task groups, about, where a table is dealt in parts.
PART_ROWS = 100_000

#: Outputs that a job writes at the same time.
OUTPUTS_AT_ONCE = 4


def workspace(spark: SparkSession) -> str:
    """Shared folder for intermediate and published tables.

    Taken from ``spark.checkpoint.dir``.  When a local session has none, a
    fresh folder is created and registered; on a cluster the setting is
    required, since a machine-local folder would not survive lost executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="basketlens-")
        spark.conf.set("spark.checkpoint.dir", path)
        log.warning("spark.checkpoint.dir unset; using local folder %s", path)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the workspace for one run of job ``name``."""
    return os.path.join(workspace(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def for_each_group(report: DataFrame, groups: list[tuple], counts=()) -> DataFrame:
    """One row for each of ``groups``, whether or not ``report`` has one.

    ``groups`` holds values of the report's first columns.  A missing group has
    0 in the columns named in ``counts`` and null in the others.
    """
    keys = report.schema.fields[:len(groups[0])]
    listed = report.sparkSession.createDataFrame(groups, ", ".join(f"{k.name} {k.dataType.simpleString()}" for k in keys))
    joined = listed.join(report, [k.name for k in keys], "left").select(*report.columns)
    return joined.fillna(0, list(counts)) if counts else joined


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a folder of its own and read it back.

    What is read afterwards is the same each time, also where a step before
    it samples its input or an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, write: Callable, outputs: Iterable[tuple]) -> list:
    """``write(*output)`` for each output, in their order; a few run at the same time.

    Small outputs leave most of a cluster idle, so the next ones start meanwhile.
    """
    with ThreadPoolExecutor(OUTPUTS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write), *output) for output in outputs]
        return [r.result() for r in running]


def in_parts(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` to tasks of about ``PART_ROWS`` rows.

    Grouping by these keys, alone or with others, then takes no more memory
    per task when the table grows. ``rows`` is the number of rows, if known.
    """
    return df.repartition(1 + (df.count() if rows is None else rows) // PART_ROWS, *keys)
