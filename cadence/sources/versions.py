"""Tables that are replaced as a whole or added to.

Every version is a complete run of the table's folder (``sources.commits``),
and readers take the last one with the rows added since. A job that stops on
the way leaves the table as it was, and of two jobs that change a table at once
the slower one works its change into the other's version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.sources.commits import commit, file_system, runs_from

VERSION, ADDITION = "version-", "addition-"
# Additions after which a table is written anew, so that reading stays quick.
MOST_ADDITIONS = 200
# Versions and additions that this process wrote and may remove again, by table.
_own: dict[str, list[str]] = {}


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def write_once(df: DataFrame, path: str) -> None:
    """Writes a Parquet table that is complete as soon as it exists; one that exists stays as it is."""
    spark = df.sparkSession
    if exists(spark, path):
        return
    staging = f"{path.rstrip('/')}-staging-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    fs, source = file_system(spark, staging)
    if not fs.rename(source, file_system(spark, path)[1]):
        raise OSError(f"cannot move {staging} to {path}")


def read_parts(spark: SparkSession, path: str, schema: T.StructType | None = None) -> tuple[DataFrame | None, int]:
    """The last version with the rows added since, and the number of additions; None before the first version."""
    runs, _ = runs_from(spark, path, VERSION)
    reader = spark.read.schema(schema) if schema else spark.read
    return (reader.parquet(*[f"{path.rstrip('/')}/{run}" for run in runs]), len(runs) - 1) if runs else (None, 0)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The last version with the rows added since; None before the first version."""
    return read_parts(spark, path, schema)[0]


def update(spark: SparkSession, path: str, change: Callable[[DataFrame | None], DataFrame], schema: T.StructType | None = None) -> None:
    """Makes ``change(present rows)`` the new version; it is called again if another job was quicker.

    Of the versions written by this process, the last two stay.
    """
    while True:
        _, number = runs_from(spark, path, VERSION)
        run = f"{VERSION}{uuid.uuid4().hex[:12]}"
        change(read(spark, path, schema)).write.parquet(f"{path.rstrip('/')}/{run}")
        own = _own.setdefault(path, [])
        if commit(spark, path, run, number):
            own.append(run)
            break
        _remove(spark, path, run)
    kept = [run for run in own if run.startswith(VERSION)][-2:]
    while len(kept) == 2 and own[0] != kept[0]:
        _remove(spark, path, own.pop(0))


def add(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Adds rows to the table without writing its other rows again."""
    run = f"{ADDITION}{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path.rstrip('/')}/{run}")
    while not commit(spark, path, run, runs_from(spark, path, VERSION)[1]):
        pass
    _own.setdefault(path, []).append(run)


def crowded(spark: SparkSession, path: str) -> bool:
    """Whether the additions since the last version are many, or larger than that version."""
    (version, *additions), _ = runs_from(spark, path, VERSION)

    def size(run: str) -> int:
        fs, folder = file_system(spark, f"{path.rstrip('/')}/{run}")
        return fs.getContentSummary(folder).getLength()

    return len(additions) >= MOST_ADDITIONS or sum(map(size, additions)) > size(version)


def _remove(spark: SparkSession, path: str, run: str) -> None:
    fs, old = file_system(spark, f"{path.rstrip('/')}/{run}")
    fs.delete(old, True)
