"""Typed songs and profiles of the raw measure tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.parsing import MEASURES, is_blank, is_valid_key, is_valid_measure, parse_measure
from cadence.functions.sql import key_sql, measure_sql
from cadence.sources import songs as song_src
from cadence.sources.tables import SONGS, read_table

# Measures profiled by the quantile sketch job.
QUANTILE_MEASURES = ("duration", "loudness", "tempo", "artist_hotness", "song_hotness")
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

_VALID = "regexp_full_match({c}, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*') AND isfinite(TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE))"

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
CLEAN_SONG_MEASURES_SQL = (
    "SELECT track_id, song_id, artist_id, artist_name, album, title, "
    + ", ".join(f"{measure_sql(c)} AS {c}" for c in ("duration", "loudness", "tempo"))
    + f", {key_sql('song_key')} AS song_key, "
    + ", ".join(f"{measure_sql(c)} AS {c}" for c in ("key_confidence", "artist_familiarity", "artist_hotness", "song_hotness"))
    + " FROM song_info"
)
MEASURE_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blanks, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND NOT coalesce({ok}, false)) AS invalid, "
    f"count(*) FILTER (WHERE coalesce({ok}, false)) AS valid FROM song_info"
    for c, ok in [(m, _VALID.format(c=m)) for m in MEASURES]
    + [("song_key", "regexp_full_match(song_key, '[+-]?[0-9]+') AND TRY_CAST(song_key AS INTEGER) IS NOT NULL")]
)
SONG_FEATURE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n, count(*) FILTER (WHERE NOT coalesce({_VALID.format(c=c)}, false)) AS defaulted, "
    f"count(*) FILTER (WHERE {measure_sql(c)} = 0.0) AS zeros, min({measure_sql(c)}) AS min, max({measure_sql(c)}) AS max, "
    f"avg({measure_sql(c)}) AS mean, stddev_pop({measure_sql(c)}) AS stddev FROM song_info"
    for c in MEASURES
)


def _long_tokens(raw: DataFrame, columns) -> DataFrame:
    """``(feature, token)``: the raw tokens of several columns, one row per row and column."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("token")) for c in columns]
    return raw.select(F.inline(F.array(*structs)))


def clean_song_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song record typed: measures as doubles (0.0 when bad), key as int (-1 when bad)."""
    return song_src.clean_song_measures(read_table(spark, tables_dir, SONGS))


def measure_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank, invalid and valid tokens per parsed song column."""
    raw = read_table(spark, tables_dir, SONGS)
    long = _long_tokens(raw, list(MEASURES) + ["song_key"])
    tok = F.col("token")
    valid = F.when(F.col("feature") == "song_key", is_valid_key(tok)).otherwise(is_valid_measure(tok))
    kind = F.when(tok.isNull(), "null").when(is_blank(tok), "blank").when(valid, "valid").otherwise("invalid")
    k = long.select(F.col("feature").alias("column"), kind.alias("kind"))
    return k.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("kind") == "null").alias("nulls"),
        F.count_if(F.col("kind") == "blank").alias("blanks"),
        F.count_if(F.col("kind") == "invalid").alias("invalid"),
        F.count_if(F.col("kind") == "valid").alias("valid"),
    )


def song_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, defaulted tokens, zeros, min, max, mean and population deviation per measure."""
    raw = read_table(spark, tables_dir, SONGS)
    long = _long_tokens(raw, MEASURES).select(
        "feature", parse_measure(F.col("token")).alias("x"), is_valid_measure(F.col("token")).alias("ok")
    )
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("ok")).alias("defaulted"),
        F.count_if(F.col("x") == 0.0).alias("zeros"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("stddev"),
    )


def hotness_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of loudness, duration and tempo with song hotness, over all rows and rated rows."""
    raw = read_table(spark, tables_dir, SONGS)
    df = raw.select(
        *[parse_measure(F.col(c)).alias(c) for c in ("loudness", "duration", "tempo", "song_hotness")],
        is_valid_measure(F.col("song_hotness")).alias("rated"),
    )
    structs = []
    for f in ("loudness", "duration", "tempo"):
        structs.append(F.struct(F.lit(f).alias("feature"), F.lit("all").alias("scope"), F.col(f).alias("x"), F.col("song_hotness").alias("y")))
        structs.append(
            F.when(
                F.col("rated"),
                F.struct(F.lit(f).alias("feature"), F.lit("rated").alias("scope"), F.col(f).alias("x"), F.col("song_hotness").alias("y")),
            )
        )
    long = df.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("s")).select("s.*")
    g = long.groupBy("feature", "scope").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    r = F.when(
        (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")),
    )
    return g.select("feature", "scope", "n", r.alias("r"))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Deciles of each measure from mergeable quantile sketches, rank error at most n/accuracy."""
    raw = read_table(spark, tables_dir, SONGS)
    long = _long_tokens(raw, QUANTILE_MEASURES).select("feature", parse_measure(F.col("token")).alias("x"))
    g = long.groupBy("feature").agg(F.percentile_approx("x", list(DECILES), accuracy).alias("v"))
    qs = F.array(*[F.lit(q) for q in DECILES])
    return g.select("feature", F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))
