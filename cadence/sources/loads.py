"""Song tables that grow by whole delivered files, each loaded once.

Every load is a run (``sources.commits``) with its accepted songs, its
quarantined lines and the list of its files. The lists of all loads are the
ledger: further loads leave out the files in it and never read the songs that
are there. A load counts as a whole, so one that stopped is offered again and
loses or repeats no row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources import songs
from cadence.sources.commits import commit, complete_runs

TABLES = ("songs", "quarantine", "files")


def loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """One of ``TABLES`` over all loads, with each row's ``load``; None before the first one."""
    paths = [f"{out_dir.rstrip('/')}/{run}/{table}" for run in complete_runs(spark, out_dir) if run]
    return spark.read.parquet(*paths) if paths else None


def load_files(spark: SparkSession, lines: DataFrame, out_dir: str, load: str) -> None:
    """Adds the files in ``lines`` (``file_name``, ``line_no``, ``line``) that no earlier load holds, under the name ``load``.

    Copies of a line count once. All lines of a file have to be offered
    together. Nothing is written if no file is new.
    """
    while True:
        before = complete_runs(spark, out_dir)
        ledger = loaded(spark, out_dir, "files")
        new = lines if ledger is None else lines.join(ledger.select("file_name"), "file_name", "left_anti")
        new = songs.classify_lines(new.dropDuplicates(["file_name", "line_no"])).withColumn("load", F.lit(load)).cache()
        try:
            if new.isEmpty():
                return
            run = f"load-{uuid.uuid4().hex[:12]}"
            tables = {
                "songs": songs.parse_accepted_lines(new, keep=("load", "file_name", "line_no")),
                "quarantine": new.filter(F.col("kind") == "quarantined").select("load", "file_name", "line_no", "line", "reason"),
                "files": new.select("load", "file_name").distinct(),
            }
            for name, table in tables.items():
                table.write.parquet(f"{out_dir.rstrip('/')}/{run}/{name}")
        finally:
            new.unpersist()
        if commit(spark, out_dir, run, len(before)):
            return
