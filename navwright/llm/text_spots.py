"""Document fingerprints from spot signatures.

A spot is a chain of content words that follows a common word. Running text is
full of spots, lists and menus have few, and an edit changes only the spots
around it. A fingerprint is the set of a text's spots; two fingerprints are
compared by the Jaccard similarity of their sets, after their lengths have
shown that they can be alike at all. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navwright.llm.tables import broadcast_if_small, read_corpus, stored

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "were", "with",
    "au", "avec", "dans", "des", "du", "elle", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui",
    "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "und", "von", "zu",
    "como", "con", "de", "del", "el", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)
#: One in so many content words also counts as an anchor, for texts without common words.
OWN_ANCHORS = 4
#: Sets whose lengths allow less similarity than this are not compared and count as unlike.
LEAST_LIKENESS = 0.05
#: Ids of one block of neighbouring documents.
BLOCK = 128


def spots(text: Column) -> Column:
    """The sorted set of spot hashes of a text: three content words after an anchor.

    A text without any spot has a hash of itself as its only one.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    placed = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("i"), w.alias("w"))), lambda p: ~p["w"].isin(*ANCHORS))

    def chains(content: Column) -> Column:
        after = lambda k: F.get(content, k)["w"]
        return F.transform(content, lambda p, k: F.when(
            (p["i"] > F.coalesce(F.get(content, k - 1)["i"], F.lit(-1)) + 1)
            | (F.pmod(F.hash(p["w"]), F.lit(OWN_ANCHORS)) == 0), F.hash(p["w"], after(k + 1), after(k + 2))))

    found = F.transform(F.array(placed), chains)[0]
    own = F.array_sort(F.array_distinct(F.filter(found, lambda h: h.isNotNull())))
    return F.when(F.size(own) > 0, own).otherwise(F.array(F.hash(text)))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two sets; 0 where their lengths alone keep it below ``least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(shorter < least * longer, F.lit(0.0)).otherwise(common / (F.size(a) + F.size(b) - common))


def alike(fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints with a likeness of ``least`` or more, and the ``likeness``.

    ``fingerprints`` has ``doc_id`` and the set ``spots``; equal sets stand
    for one another under their smallest id. Sets are dealt to partitions of
    similar length, each to its own and the next, and meet on one of the few
    smallest spots that any set so alike must share.
    """
    step = F.lit(-1 / F.log(F.lit(float(least))))
    sets = fingerprints.groupBy("spots").agg(F.min("doc_id").alias("id")).withColumn("n", F.size("spots")).withColumn(
        "part", F.floor(F.log("n") * step)).withColumn("first", F.slice("spots", 1, F.expr(
            f"n - cast(ceil({float(least)}D * n) as int) + 1")))
    left = sets.select(F.col("id").alias("a"), F.col("spots").alias("x"), F.col("n").alias("m"), F.explode("first").alias("spot"),
                       "part")
    right = sets.select(F.col("id").alias("b"), F.col("spots").alias("y"), "n", F.explode("first").alias("spot"),
                        F.explode(F.array(F.col("part") - 1, "part", F.col("part") + 1)).alias("part"))
    met = left.join(right, ["part", "spot"]).where((F.col("a") < F.col("b")) & (
        F.least("m", "n") >= least * F.greatest("m", "n"))).dropDuplicates(["a", "b"])
    return met.select("a", "b", likeness(F.col("x"), F.col("y"), least).alias("likeness")).where(F.col("likeness") >= least)


def _with_block_before(firsts: DataFrame) -> DataFrame:
    """``doc_id`` of each block's first document, and as ``block`` the block before its own; before the first is the last.

    Blocks are sorted in ranges. Only the last block of each range is looked at across ranges.
    """
    ranges = stored(firsts.repartitionByRange("block").withColumn("range", F.spark_partition_id()), "block-ranges")
    lasts = ranges.groupBy("range").agg(F.max("block").alias("last"))
    earlier = lasts.select("range", F.coalesce(F.lag("last").over(Window.orderBy("range")), F.max("last").over(
        Window.partitionBy())).alias("earlier"))
    own = F.lag("block").over(Window.partitionBy("range").orderBy("block"))
    return ranges.withColumn("own", own).join(F.broadcast(earlier), "range").select(
        "doc_id", F.coalesce("own", "earlier").alias("block"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and its ``spots``, with the text and spots of the next larger id; the first follows the last.

    Neighbours meet in blocks of ids, each of which also gets the first
    document of the following block. A row without an id has an empty next text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    own = F.struct("text", spots(F.col("text")).alias("spots"))
    known = rows.where("doc_id is not null").withColumn("block", F.floor(F.col("doc_id") / BLOCK))
    before = stored(_with_block_before(known.groupBy("block").agg(F.min("doc_id").alias("doc_id"))), "block-firsts")
    guests = known.drop("block").join(broadcast_if_small(before), "doc_id").dropDuplicates(["doc_id"])
    both = known.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True))).select(
        "doc_id", "block", "guest", own.alias("own"))
    following = F.lead("own").over(Window.partitionBy("block").orderBy("guest", "doc_id"))
    alone = rows.where("doc_id is null").select("doc_id", own.alias("own")).withColumn(
        "following", F.struct(F.lit("").alias("text"), spots(F.lit("")).alias("spots")))
    return both.withColumn("following", following).where("not guest").select("doc_id", "own", "following").unionByName(
        alone).select("doc_id", "own.*", F.col("following.text").alias("next_text"), F.col("following.spots").alias("next_spots"))


def fingerprints_after_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` and of the same texts with their last quarter exchanged.

    The exchanged quarter is the beginning of the next document. ``near_edited``
    and ``near_next`` tell how like a document's fingerprint is to that of its
    edited text and to that of the next document. A null text is an empty one.
    """
    quarter = F.floor(F.length("text") / 4).cast("int")
    rows = with_next_text(docs).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter)))
    compared = rows.withColumn("edited_spots", spots(F.col("edited")))
    written = lambda column: F.array_join(F.col(column).cast("array<string>"), ",")
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written("spots").alias("fingerprint"), written("edited_spots").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"), likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and their edited texts."""
    return fingerprints_after_edit(read_corpus(spark, root, "documents"))
