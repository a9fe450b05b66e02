"""Keep-first and whole-row deduplication.

Keep-first is ``row_number() == 1`` over a window partitioned by the key.
Spark plans this with a partial ``WindowGroupLimit`` before the shuffle, so
each map task already keeps one row per key: a key repeated across a third
of the table still reaches its reducer as at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_order(df: DataFrame, first: Sequence[str | Column], exclude: Sequence[str] = ()) -> list[Column]:
    """Ordering ``first`` ascending, then every other column in column order, nulls last.

    This is the "first by landing time, ties to the smallest row" order that
    makes keep-first deterministic.
    """
    firsts = [F.col(c) if isinstance(c, str) else c for c in first]
    named = {c for c in first if isinstance(c, str)}
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in named and c not in exclude]
    return [c.asc_nulls_last() for c in firsts] + rest


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], valid: str | None = None) -> DataFrame:
    """Keep the first row per key in the given order; with ``valid``, the first row whose flag is true.

    Validity is ranked first inside the window instead of filtered before
    it: the first valid row is the same, every typed value is computed once
    in the projection below the window (a filter placed before the window is
    pushed into the scan with each expression inlined again), and the
    partial group limit before the shuffle still keeps one row per key.
    """
    ranked_order = ([F.col(valid).desc()] if valid else []) + list(order)
    w = Window.partitionBy(*keys).orderBy(*ranked_order)
    kept = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    if valid:
        kept = kept.where(F.col(valid)).drop(valid)
    return kept.drop("_rank")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once; nulls compare equal. Map-side combined."""
    return df.distinct()


def content_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Short keys that are equal where rows are equal in all of ``columns``, nulls included.

    All text goes into one SHA-256 digest cut to 16 bytes, each value led by its length; other
    columns stay as they are. Grouping by these holds far less in memory than grouping by the values.
    """
    texts = [F.col(f"`{c}`") for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    rest = [F.col(f"`{c}`") for c in columns if not isinstance(df.schema[c].dataType, T.StringType)]
    if not texts:
        return rest
    marked = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]
    return [F.substring(F.unhex(F.sha2(F.concat(*marked), 256)), 1, 16).alias("_texts"), *rest]
