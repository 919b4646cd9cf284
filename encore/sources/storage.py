"""Shared storage locations for intermediate tables, saved state and checkpoints.

Everything a job writes for itself (checkpoints, written intermediate tables, model state) lives
under the folder the cluster names in ``spark.checkpoint.dir``, which every executor can reach. Only
a local session that names no folder gets a temporary one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if a cluster's session names none.

    The setting comes first: Spark checkpoints into a folder of its own below it, which no later
    session would find again.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not named and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="encore-"))
    return (named or context.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, location: str, what: str) -> str:
    """A stable folder under the shared root for state derived from the tables at ``location``."""
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/encore-state/{digest}/{what}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes whenever a file under the paths is added, removed or rewritten.

    Only names, sizes and modification times are read, never file contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.count("h").alias("files"), F.bit_xor("h").alias("all")).first()
    return f"{seen['files']}-{(seen['all'] or 0) & (1 << 64) - 1:016x}"


def save_copy(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``path``, mark it as finished and return it.

    Nothing is overwritten, so jobs that save the same state at once do not disturb each other.
    """
    folder = f"{path}/copy-{uuid.uuid4().hex[:12]}"
    write(folder)
    mark_finished(spark, folder)
    return folder


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Note in a folder that everything in it is written."""
    spark.createDataFrame([("ok",)], "s string").coalesce(1).write.text(f"{folder}/_COMPLETE")


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of this pattern that are marked as finished."""
    marks = _hadoop_path(spark, f"{pattern}/_COMPLETE/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getParent().toString() for status in found or [])


def finished_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the finished folders ``v0``, ``v1``, ... below ``path``."""
    return [int(folder.rpartition("/v")[2]) for folder in _finished(spark, f"{path}/v*")]


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """A folder that ``save_copy`` finished below ``path``, if there is one."""
    return next(iter(_finished(spark, f"{path}/copy-*")), None)


def path_exists(spark: SparkSession, path: str) -> bool:
    where = _hadoop_path(spark, path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once in the shared folder and read back.

    Use it before a plan reads the same input several times (a sampling pass, then the final
    pass): later passes read the written table instead of replaying its lineage.
    """
    path = run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint in the shared folder, which keeps partitions and row order."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
