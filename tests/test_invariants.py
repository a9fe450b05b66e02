"""Laws that hold whatever the data: normalising twice equals once, results do not depend on partitioning,
and the gap fill's row count equals the sum of each fund's date span."""

import random

from pyspark.sql import functions as F

from navwright.functions import normalize_value
from navwright.functions.text import NULL_TOKENS, WHITESPACE
from navwright.plans import cleaning, reports
from support import canon_rows


def random_texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    pieces = list(NULL_TOKENS) + ["nan", "None", "NaN", "Fund", "A  B", "x", "1,000", "—", "’"]
    out = []
    for _ in range(n):
        left = "".join(rng.choice(WHITESPACE) for _ in range(rng.randint(0, 3)))
        right = "".join(rng.choice(WHITESPACE) for _ in range(rng.randint(0, 3)))
        out.append(left + rng.choice(pieces) + right)
    return out


def test_normalize_twice_changes_only_stripped_null_tokens(spark):
    """Twice equals once except where the first pass leaves a landed null token.

    ' NA ' strips to 'NA' and blanks to '', which are kept on the first pass
    (only values landed exactly as a token are null) but are tokens for a
    second pass; every other value is stable.
    """
    df = spark.createDataFrame([(t,) for t in random_texts(2000)], "v string")
    once = df.select(normalize_value(F.col("v")).alias("v"))
    changed = once.withColumn("w", normalize_value(F.col("v"))).where(~F.col("v").eqNullSafe(F.col("w")))
    assert changed.where(~F.col("v").isin(*NULL_TOKENS) | F.col("w").isNotNull()).count() == 0
    stable = once.where(F.col("v").isNull() | ~F.col("v").isin(*NULL_TOKENS))
    assert stable.withColumn("w", normalize_value(F.col("v"))).where(~F.col("v").eqNullSafe(F.col("w"))).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, small_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = canon_rows(reports.monthly_average_nav(spark, small_root).collect())
        b = canon_rows(cleaning.clean_transactions(spark, small_root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert canon_rows(reports.monthly_average_nav(spark, small_root).collect()) == a
        assert canon_rows(cleaning.clean_transactions(spark, small_root).collect()) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_filled_rows_equal_date_spans(spark, small_root):
    history = cleaning.clean_nav_history(spark, small_root)
    spans = history.groupBy("amfi_code").agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("span"), F.count(F.lit(1)).alias("rows"))
    assert spans.where(F.col("span") != F.col("rows")).count() == 0
    assert history.groupBy("amfi_code", "date").count().where("count > 1").count() == 0
