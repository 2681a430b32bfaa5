"""Which runs of an output folder are complete.

A job writes all its files into a run folder of its own and then marks the run
with one small numbered file that names it. Nothing is renamed or replaced, so
this is safe on object stores too: whenever a job stops, readers see the runs
that were complete before. A number is given once, so of two jobs that finish
together one has to look again at what the other added.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FOLDER = "_complete"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marks(spark: SparkSession, out_dir: str) -> list[str]:
    fs, folder = file_system(spark, f"{out_dir.rstrip('/')}/{FOLDER}")
    return sorted(s.getPath().toString() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def _named(spark: SparkSession, mark: str) -> str:
    fs, path = file_system(spark, mark)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def complete_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the complete runs in order; empty where a number was taken but no run named."""
    return [_named(spark, mark) for mark in _marks(spark, out_dir)]


def last_run(spark: SparkSession, out_dir: str) -> tuple[str | None, int]:
    """Name of the last complete run, and how many numbers are taken."""
    marks = _marks(spark, out_dir)
    return next(filter(None, (_named(spark, mark) for mark in reversed(marks))), None), len(marks)


def runs_from(spark: SparkSession, out_dir: str, prefix: str) -> tuple[list[str], int]:
    """Names of the complete runs from the last one that begins with ``prefix`` on, and how many numbers are taken."""
    marks, names = _marks(spark, out_dir), []
    for mark in reversed(marks):
        names.append(_named(spark, mark))
        if names[-1].startswith(prefix):
            break
    return [n for n in reversed(names) if n], len(marks)


def commit(spark: SparkSession, out_dir: str, run: str, before: int) -> bool:
    """Marks a run as the one after the first ``before``; False if another run was quicker."""
    fs, mark = file_system(spark, f"{out_dir.rstrip('/')}/{FOLDER}/{before + 1:010}")
    try:
        stream = fs.create(mark, False)
    except Exception:
        if fs.exists(mark):
            return False
        raise
    stream.write(bytearray(run.encode()))
    stream.close()
    return True
