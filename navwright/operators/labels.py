"""Hand-written fund labels compared with the names of all funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The sorted set of runs of letters and digits in a text, without regard to case; empty for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{Nd}]+)"))
    return F.array_sort(F.array_distinct(F.transform(runs, lambda w: F.lower(F.upper(w)))))


def label_audit(funds: DataFrame) -> DataFrame:
    """Whether each fund's label fits its own name, how many funds it fits, and which fund it names.

    A label fits a name that has all of its words. Equal sets of words are
    compared once, however many funds share them, and a label meets only
    names that have its rarest word.
    """
    worded = funds.select("amfi_code", "scheme_label", "scheme_name", words(F.col("scheme_label")).alias("label"),
                          words(F.col("scheme_name")).alias("name")).where(F.size("label") > 0)
    names = funds.select("amfi_code", words(F.col("scheme_name")).alias("name")).groupBy("name").agg(
        F.count(F.lit(1)).alias("funds"), F.min("amfi_code").alias("code"))
    by_word = names.select("*", F.explode("name").alias("word"))
    spread = by_word.groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    # A word that no name has is the rarest of all, so its label meets nothing.
    rarest = worded.select("label").distinct().select("label", F.explode("label").alias("word")).join(
        spread, "word", "left").groupBy("label").agg(F.min_by("word", F.struct(F.coalesce("names", F.lit(0)), "word")).alias("word"))
    fitting = rarest.join(by_word, "word").where(F.size(F.array_except("label", "name")) == 0).groupBy("label").agg(
        F.sum("funds").alias("fitting_funds"), F.min_by("code", F.struct(F.size("name"), "code")).alias("best"))
    own = F.size(F.array_except("label", "name")) == 0
    audited = worded.join(fitting, "label", "left").select(
        "amfi_code", "scheme_label", "scheme_name", own.alias("label_is_right"),
        F.coalesce("fitting_funds", F.lit(0)).alias("fitting_funds"),
        F.when(own, F.col("amfi_code")).otherwise(F.col("best")).alias("named_amfi_code"))
    named = funds.select(F.col("amfi_code").alias("named_amfi_code"), F.col("scheme_name").alias("named_scheme_name"))
    return audited.join(named, "named_amfi_code", "left").select(*audited.columns, "named_scheme_name")
