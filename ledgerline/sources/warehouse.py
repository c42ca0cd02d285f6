"""Where jobs write: versioned table folders under the cluster's shared folder.

Every written table goes to a new folder and is read back from there, which
cuts the lineage (a lost executor recomputes from the written files, not from
the whole plan) and never overwrites a table the plan is still reading.  The
shared folder is the one the cluster names in ``spark.checkpoint.dir``.

A folder counts as finished once Spark's ``_SUCCESS`` marker is in it, which
lets a stopped run resume from its last finished stage.  A half-written
folder left by a crash is never deleted: the next attempt writes beside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


class NoSharedFolderError(RuntimeError):
    """The session names no shared folder for written tables."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def run_key(*parts: object) -> str:
    """A short stable name for a run, derived from its inputs and parameters."""
    return hashlib.sha1("\x1f".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]


def run_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """The folder of one run of ``job``: ``<shared>/ledgerline/<job>/<key>``."""
    return f"{shared_dir(spark)}/ledgerline/{job}/{run_key(job, *key_parts)}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def input_state(spark: SparkSession, folder: str) -> str:
    """A name for what ``folder`` holds now: it changes when a file is added, removed or rewritten."""
    path, fs = _fs_path(spark, folder)
    if not fs.exists(path):
        return "empty"
    files, seen = fs.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return run_key(*sorted(seen))


def _next_attempt(spark: SparkSession, path: str) -> str:
    attempt, target = 1, path
    while path_exists(spark, target):
        attempt += 1
        target = f"{path}.attempt{attempt}"
    return target


def finished_version(spark: SparkSession, path: str) -> str | None:
    """The finished attempt of table folder ``path``, if any."""
    attempt = 1
    while True:
        candidate = path if attempt == 1 else f"{path}.attempt{attempt}"
        if is_finished(spark, candidate):
            return candidate
        if not path_exists(spark, candidate):
            return None
        attempt += 1


def all_at_once(spark: SparkSession, *writes: Callable[[], T]) -> list[T]:
    """Run independent writes side by side, so small tables don't wait for each other."""
    with ThreadPool(len(writes)) as pool:
        return pool.map(lambda write: write(), [inheritable_thread_target(spark)(write) for write in writes], chunksize=1)


def materialize(df: DataFrame, path: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` once and return the written table.

    ``folders_by`` names columns each of whose values gets a folder of its own.

    If a finished copy already exists (a resumed run), it is read instead of
    recomputing.  A folder without ``_SUCCESS`` is a crashed attempt; it is
    left alone and the table is written to the next attempt folder.
    """
    spark = df.sparkSession
    done = finished_version(spark, path)
    if done is not None:
        return spark.read.parquet(done)
    target = _next_attempt(spark, path)
    df.write.mode("errorifexists").parquet(target, partitionBy=list(folders_by) or None, compression="zstd")
    return spark.read.parquet(target)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a report as CSV with a header; an empty report writes the header only.

    ``single_file`` gathers the rows into one file and is meant for bounded
    reports such as a top ten.  Values are written as they are: no trimming,
    and quotes inside values are doubled.  A finished export is kept; beside a
    half-written one the next attempt is written.  Returns the folder that holds the report.
    """
    spark = df.sparkSession
    done = finished_version(spark, path)
    if done is not None:
        return done
    target = _next_attempt(spark, path)
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    return target
