"""Session helpers: the shared work folder and materialised stages.

Jobs write their tables (quarantine, dense series, features, models) under
the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage on a cluster. Only on a local master, as in tests, is a
private folder created when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The tables from which dense series, features and models are made.
SERIES_TABLES = ("peak_series", "peak_obs", "peak_lines", "holiday_calendar")

#: Rows of series in a task: fewer if there are few in all, so that all cores have some.
FEW_ROWS, TASK_ROWS, LEAST_TASKS = 20_000, 300_000, 24

_LOCK = threading.Lock()
_RUNS: dict[str, str] = {}
_MATERIALISED: dict[tuple[str, str, str, str], tuple[str, list[str]]] = {}


def local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    When unset on a local master a private folder is made and registered as
    the checkpoint folder; on a cluster a missing setting is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not local_master(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    d = tempfile.mkdtemp(prefix="peakwise-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def _session_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession) -> str:
    """A folder private to this session's run, under the shared folder."""
    key = _session_key(spark)
    with _LOCK:
        if key not in _RUNS:
            base = shared_dir(spark)
            _RUNS[key] = os.path.join(base.rstrip("/"), "peakwise", uuid.uuid4().hex)
        return _RUNS[key]


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(run_dir(spark), *parts)


def inputs_version(spark: SparkSession, root: str, tables: Sequence[str] = SERIES_TABLES) -> str:
    """Changes when a file of one of the ``tables`` in ``root`` is added, removed or rewritten.

    Only names, sizes and times are read, not the files.
    """
    paths = [f"{root}/{name}.parquet" for name in tables]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    n, mixed = files.agg(F.count("*"), F.bit_xor("h")).first()
    return f"{n}-{(mixed or 0) % 2**64:016x}"


def materialise(
    spark: SparkSession,
    root: str,
    name: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
    tables: Sequence[str] = SERIES_TABLES,
) -> DataFrame:
    """Write the stage ``name`` for the input folder ``root`` once per session
    and read it back; later calls in the same session reuse the written table
    as long as the files of the input ``tables`` stay the same.

    Writing cuts the lineage, so later stages start from a Parquet scan and a
    lost executor recomputes only from this table.
    """
    key = (_session_key(spark), root, inputs_version(spark, root, tables), name)
    with _LOCK:
        found = _MATERIALISED.get(key)
    if found is None:
        path = output_path(spark, "stages", f"{name}-{uuid.uuid4().hex[:8]}")
        df = build()
        columns = df.columns
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        found = (path, columns)
        with _LOCK:
            _MATERIALISED[key] = found
    path, columns = found
    return spark.read.parquet(path).select(*columns)


def by_series(rows: DataFrame, n: int | None = None) -> DataFrame:
    """``rows`` with all of a series in one task, and about ``TASK_ROWS`` in each however many there are.

    ``n`` is about their number; if it isn't given they are counted, so they should be a written table.
    """
    n = rows.count() if n is None else n
    return rows.repartition(1 + max(n // TASK_ROWS, min(n // FEW_ROWS, LEAST_TASKS)), "series_id")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and were written completely."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().toString() for f in found)
