"""Keyed Parquet tables: replacing the rows of changed keys, and appending rows of new keys.

Running the same update again gives the same table, which is what a
restarted stream needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cadence.sources import versions


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, key: Sequence[str]) -> None:
    """Rows of ``rows`` replace the rows with the same key; other rows stay."""

    def change(current: DataFrame | None) -> DataFrame:
        if current is None:
            return rows
        return current.join(rows.select(*key), list(key), "left_anti").select(*rows.columns).unionByName(rows)

    versions.update(spark, path, change, rows.schema)


def append_new_keys(spark: SparkSession, path: str, rows: DataFrame, key: Sequence[str]) -> None:
    """Appends the rows whose key the table does not hold yet."""
    new = rows.dropDuplicates(list(key))
    if versions.exists(spark, path):
        # the schema is given so that a table whose writes so far were empty still reads
        new = new.join(spark.read.schema(new.schema).parquet(path).select(*key), list(key), "left_anti")
    new.write.mode("append").parquet(path)
