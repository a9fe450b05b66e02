"""The corpus pipeline over a small folder with odd rows and columns named like those that its stages use inside."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from navwright.llm import languages
from support import data_root

CLASHING = ("n", "rated_id", "rated_copies", "marked_id", "kept", "rank", "group", "component_id", "score", "k", "tokens", "node")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, small = tmp_path_factory.mktemp("corpus"), data_root("sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(900_001, None), (900_002, ""), (900_003, "word " * 30_000), (900_004, "½ ² ①")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).unionByName(docs.where("doc_id < 3"))
    docs.select("*", *[F.lit("x").alias(c) for c in CLASHING]).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{small}/labels.parquet").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_the_pipeline_packs_what_its_stages_keep(spark, folder):
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == first.columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0.5 * sizes[0]
    sequences = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        assert len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in map(sorted, sequences.values()):
        assert sum(length for _, length in places) <= 1024
        assert all(a + length == b for (a, length), (b, _) in zip([(0, 0), *places], places))


def test_masking_does_without_character_counts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    assert corpus_pipeline.mask_personal_data(spark, docs, folder).columns == docs.columns


def test_every_language_of_a_text_is_found_and_number_signs_are_none(spark):
    words = {"a": "bada baka", "e": "kelle venne", "i": "minni sitti", "o": "gotto mollo", "u": "zuggu rullu", "y": "fyssy hyrry"}
    known = [(k, name, f"{text} " * 40) for k, (name, text) in enumerate(words.items())]
    docs = spark.createDataFrame([(*r, 7) for r in known], "doc_id long, lang string, text string, n int")
    learnt = languages.learn(docs, F.lit(True))
    mixed = spark.createDataFrame([(1, " ".join(f"{t} " * 60 for t in words.values())), (2, "½ ² ①"), (3, words["o"])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.predict(mixed, learnt).collect()}
    assert {part.split(":")[0] for part in got[1]["languages"].split(",")} == set(words)
    assert (got[2]["lang_pred"], got[2]["score"], got[3]["lang_pred"]) == ("und", 0.0, "o")
