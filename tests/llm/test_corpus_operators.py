"""Corpus operators on small made-up rows: odd values, empty tables, round trips and brute-force comparisons."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from navwright.llm import (
    languages, length_histogram, mixing, near_duplicates, packing, personal_data, similar_vectors, text_spots, toxicity, warc)
from navwright.llm.tables import read_corpus, stored
from navwright.llm.tokens import SPECIAL, Encoder, tokenizer_folder
from support import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, sets string"


@pytest.fixture(scope="module")
def docs(spark, small_root):
    read_corpus(spark, small_root, "documents")
    chance, rows = random.Random(5), []
    words = [f"w{k}" for k in range(400)]
    for k in range(40):
        text = " ".join(chance.choices(words, k=120))
        rows += [(3 * k, text), (3 * k + 1, text.replace(" ", "\n", 1)), (3 * k + 2, text.rsplit(" ", chance.choice((2, 9, 20)))[0])]
    rows += [(500, None), (501, ""), (502, " \t\n"), (503, "One two"), (504, "one TWO"), (505, "one two three"), (None, "no id here"),
             (506, "long " * 30_000), (507, f"a {SPECIAL} b"), (508, "é  ö　x")]
    rows = [(i, t, "en", f"s{(i or 0) % 3}" if i != 9 else None, 1, "x") for i, t in rows]
    return stored(spark.createDataFrame(rows + rows[:1], SCHEMA), "made-up-documents")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_duplicates_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 2)
    sets = {}
    for i, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    reach = {i: i for i in sets if i is not None}
    for _ in range(5):
        for a in reach:
            for b in reach:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    reach[a] = reach[b] = min(reach[a], reach[b])
    for row in near_duplicates.near_duplicates(docs, width=4).collect():
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == reach.get(row["doc_id"])
        assert row["kept"] == (row["doc_id"] is None or row["component_id"] == row["doc_id"])


def test_one_document_of_each_group_stays(docs):
    left = near_duplicates.without_near_duplicates(docs)
    ids = [r["doc_id"] for r in left.collect()]
    assert left.columns == docs.columns and len(ids) == len(set(ids)) and {0, 500, 501, None} <= set(ids) and 1 not in ids


def test_packing_is_gapless_and_whole(docs):
    encoder, texts = Encoder.of(tokenizer_folder()), defaultdict(list)
    for i, text in docs.select("doc_id", "text").collect():
        texts[i].append(encoder.ids(text))
    sequences, found = defaultdict(list), defaultdict(int)
    for r in packing.pack_documents(docs, 256).collect():
        ids = texts[r["doc_id"]][0] + type(texts[0][0])("I", [2])
        assert ids[r["start"]:r["start"] + r["length"]].tolist() == r["ids"]
        assert r["piece"] == 0 or r["length"] == 256
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"]] += r["length"]
    assert dict(found) == {i: sum(len(t) + 1 for t in own) for i, own in texts.items()}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


@pytest.mark.parametrize("histogram, most", [
    ({k: 100 for k in (*range(200, 260), *range(330, 360), *range(400, 440))}, 0.95),
    ({k: 7 for k in range(1, 1025)}, 1),
    ({300: 10 ** 9, 1: 3}, 1),
    ({1024: 4}, 1),
    ({}, 1),
])
def test_packing_program_needs_no_more_sequences_than_largest_first(histogram, most):
    placed, sequences = defaultdict(int), 0
    for times, taken in packing.configurations(histogram):
        assert times > 0 and sum(length * n for length, n in taken.items()) <= 1024
        sequences += times
        for length, n in taken.items():
            placed[length] += times * n
    assert placed == histogram
    left, plain = dict(histogram), 0
    while left:
        room, taken = 1024, {}
        for length in sorted(left, reverse=True):
            if n := min(room // length, left[length]):
                taken[length] = n
                room -= n * length
        times = min(left[length] // n for length, n in taken.items())
        plain += times
        left = {length: n - times * taken.get(length, 0) for length, n in left.items() if n > times * taken.get(length, 0)}
    assert sequences <= most * plain


def test_checksums_are_those_of_the_packed_ids(docs):
    pieces = packing.pack_documents(docs, 256)
    want = {(r["sequence_id"], r["offset"]): zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces.collect()}
    summed = packing.with_checksums(pieces)
    assert {(r["sequence_id"], r["offset"]): r["ids_crc32"] for r in summed.collect()} == want
    assert summed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def test_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    for text in ("a  b", " a \n\n b ", "don't 12", "　日本 x", "é É  ", f"x{SPECIAL}y", "\t\t", "a  b", "😀 x"):
        assert list(Encoder.of(tokenizer_folder()).ids(text)) == exact.encode(text, add_special_tokens=False).ids


def test_token_counts_for_every_limit(docs):
    lengths = [r["tokens"] for r in length_histogram.encoded_lengths(docs).collect()]
    rows = length_histogram.context_limits(length_histogram.encoded_lengths(docs)).collect()
    assert sorted(r["context_limit"] for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r["context_limit"]
        assert (r["fitting"], r["truncated_tokens"], r["total_tokens"]) == (
            sum(n <= limit for n in lengths), sum(min(n, limit) for n in lengths), sum(lengths))


def test_archives_give_back_every_payload(spark, tmp_path):
    inner = "<p>WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabc"  # made up to look like a record
    pages = [(1, "u", inner * 40), (2, None, inner * 40), (3, "a\r\nb", None), (4, "u", "x" * 999), (5, "u", "x" * 999),
             (6, "u", "é" * 600), (7, "u", "é" * 600), (8, "u", "WARC/1.0\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archives")
    holder = {1: 2, 6: 7}
    for r in warc.read_archives(spark, f"{tmp_path}/archives").collect():
        data = (dict((i, h) for i, _, h in pages)[r["page_id"]] or "").encode()
        assert tuple(r)[1:] == (len(data), hashlib.sha1(data).hexdigest(),
                                "revisit" if r["page_id"] in holder else "response", holder.get(r["page_id"]))


def test_vectors_match_brute_force(spark, small_root, monkeypatch):
    read_corpus(spark, small_root, "embeddings")
    monkeypatch.setattr(similar_vectors, "GROUP", 30)
    random_numbers = np.random.default_rng(2)
    centres = random_numbers.normal(size=(30, 32))
    vectors = [centres[k % 30] + random_numbers.normal(size=32) * 0.28 for k in range(240)] + [centres[0]] * 3
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [1.0, None], 1)]
    found = {r["vec_id"]: r for r in similar_vectors.vector_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([np.float32(v) for v in vectors], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ((np.arange(243)[:, None] - np.arange(243)) % 2 == 0) & ~np.eye(243, dtype=bool)
    links = np.array([found[k]["n_links"] for k in range(243)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.95 * near.sum() > 0
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(900, 905))


def test_longer_keys_find_as_many_similar_vectors():
    chance = np.random.default_rng(8)
    for size, vectors in ((16, 1_000), (64, 5_000), (64, 3_000_000)):
        bits = similar_vectors.key_size(vectors)
        tables = similar_vectors.table_count(bits, 0.93)
        one, side = (similar_vectors._unit(chance.normal(size=(2000, size))) for _ in range(2))
        side = similar_vectors._unit(side - (side * one).sum(1, keepdims=True) * one)
        rotations = similar_vectors.learn_rotations(one, bits * tables, steps=5)
        codes = [similar_vectors._codes(v, rotations, bits) for v in (one, 0.93 * one + np.sqrt(1 - 0.93 ** 2) * side)]
        assert codes[0].shape == (2000, tables) and (codes[0] == codes[1]).any(1).mean() >= 0.98
        # Unlike vectors seldom meet, so comparisons grow about as the vectors do.
        assert (codes[0] == np.roll(codes[0], 1, 0)).mean() <= 8 / 2 ** bits + 1e-4


def test_vectors_of_several_sizes(spark, small_root):
    read_corpus(spark, small_root, "embeddings")
    chance = np.random.default_rng(4)
    rows = [(k, [float(x) for x in chance.normal(size=1 + k % 5)], 1) for k in range(60)]
    rows += [(k + 100, v, label) for k, v, label in rows]
    found = {r["vec_id"]: r for r in similar_vectors.vector_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(found[k]["n_links"] >= 1 and found[k + 100]["component_id"] == found[k]["component_id"] for k in range(60))
    assert {r["component_id"] % 5 for k, r in found.items() if k % 5 == 4} == {4}


def test_a_chain_of_similar_vectors_is_one_component(spark, small_root):
    read_corpus(spark, small_root, "embeddings")
    chance = np.random.default_rng(5)
    chain = [np.eye(32)[0]]
    while len(chain) < 60:
        side = chance.normal(size=32)
        side -= (side @ chain[-1]) * chain[-1]
        chain.append(0.97 * chain[-1] + np.sqrt(1 - 0.97 ** 2) * side / np.linalg.norm(side))
    ids = chance.permutation(60).tolist()
    rows = [(k, [float(x) for x in v], 1) for k, v in zip(ids, chain)]
    found = similar_vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_personal_spans_match_the_plain_patterns():
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    chance = random.Random(1)
    parts = ["a", "b.", "@", ".com", "1", "23", "4111 1111 1111 1111", "10.0.0.1", "+", "+44 20", "(7", "-", " ", "é", "%", "x@y.z", "555"]
    for _ in range(5000):
        text, want = "".join(chance.choices(parts, k=chance.randint(1, 14))), []
        for kind, pattern in enumerate(plain):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if (kind == 0 or kind == 1 and max(map(int, m.group().split("."))) < 256 or kind == 3 and 9 <= len(digits) <= 15
                        or kind == 2 and 13 <= len(digits) <= 19 and personal_data._luhn(digits)):
                    want.append((kind, *m.span()))
        assert personal_data.pattern_spans(text) == want, text


def test_masking_keeps_columns_and_the_rest_of_the_text(spark, docs):
    made_up = spark.createDataFrame([(1, "write to ann@example.org, now", 7), (2, None, 8)], "doc_id long, text string, extra int")
    masked = personal_data.mask_personal_data(made_up, personal_data.learn(made_up))
    assert sorted(map(tuple, masked.collect())) == [(1, "write to <email>, now", 7), (2, None, 8)]


def test_the_random_field_finds_what_no_pattern_matches(spark):
    chance = random.Random(8)  # all numbers, addresses and secrets here are made up
    secret = lambda: "".join(chance.choices("0123456789abcdef", k=40))
    texts = []
    for k in range(150):
        texts += [f"call me on +1 (555) 01{k % 10}-{1000 + k} or at ann{k}@example{k % 7}.org today", f'set token = "{secret()}" there',
                  f"in {1900 + k} there were {k} of {k}.{k % 9} and 4{k:03}{10 ** 11 + k} items", f"version {k}.{k % 5}, page {k}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = personal_data.learn(rows)
    for text, kind, found in [
        ("or call 1 (555) 014-1234 now", "phone", "1 (555) 014-1234"),
        ("write to bob(at)example.org please", "email", "bob(at)example.org"),
        (f"it began with {(own := secret())}, then", "secret", own),
        ("in 1984 there were 12 of them", None, None),
        ("see 300.1.1.1 for more", None, None),
        ("1.2.3.² and nothing", None, None),
    ]:
        certain, every = personal_data.personal_spans(text, weights)
        assert not certain and [(personal_data.KINDS[k], text[a:b]) for k, a, b in every] == ([(kind, found)] if kind else []), text


def test_the_best_reading_of_a_run_matches_brute_force():
    chance = np.random.default_rng(4)

    def best(spans, scores, n):
        """Greatest total over all ways to cut the first ``n`` words into spans."""
        return max((best(spans, scores, i) + own.max() for (i, j, *_), own in zip(spans, scores) if j == n), default=0.0)

    for text in ("a1 22 3.3 +44 5", "1.2.3.4 x@y.z 7", "4111 1111 1111 1111 12 9", "9 " * 8):
        weights = chance.normal(size=(len(personal_data.KINDS) + 1, personal_data.FEATURES))
        (run, before), = personal_data._runs(text)
        spans = personal_data._lattice(text, run, before)
        scores = personal_data._scores(spans, weights)
        scores[:, :len(personal_data.KINDS)] -= personal_data.MARGIN
        own = {(a, b): s for (_, _, a, b, _), s in zip(spans, scores)}
        found = personal_data.likely_spans(text, weights)
        covered = {k for k, (a, b) in enumerate(run) for _, start, end in found if start < b and a < end}
        total = sum(own[a, b][k] for k, a, b in found) + sum(own[w][-1] for k, w in enumerate(run) if k not in covered)
        assert abs(total - best(spans, scores, len(run))) < 1e-9


def test_held_out_toxicity_and_language(spark, small_root):
    scored = toxicity.toxicity_scores(spark, small_root).join(read_corpus(spark, small_root, "labels"), "doc_id").where("held_out")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert dict(map(tuple, right))[0] >= 0.97 and dict(map(tuple, right))[1] >= 0.6
    named = languages.document_languages(spark, small_root).join(read_corpus(spark, small_root, "documents"), "doc_id")
    assert named.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_scores_do_not_depend_on_how_many_labels_are_taken(spark, monkeypatch):
    texts, labels = (read_corpus(spark, data_root("sf0.1"), name) for name in ("documents", "labels"))
    clean, average = texts.join(labels.where("toxic = 0").select("doc_id"), "doc_id"), []
    for rows in (6000, 350):
        monkeypatch.setattr(toxicity, "LABELLED_ROWS", rows)
        average.append(toxicity.score(clean, toxicity.learn(texts, labels, F.lit(True))).agg(F.avg("score")).first()[0])
    assert abs(average[0] - average[1]) < 0.02


def test_mixing_reaches_its_targets(docs):
    rates = mixing.mixing_rates(docs.where("doc_id < 500"), {"s0": 1.0, "s1": 2.0, "s2": 1.0})
    expected = dict(map(tuple, rates.groupBy("source").agg(F.sum(F.expr("tokens * rate"))).collect()))
    assert 1.6 < expected["s1"] / expected["s0"] < 2.4
    assert mixing.mixed(docs).columns == docs.columns


def test_a_rare_source_beside_a_large_one_reaches_its_target(spark):
    names = ["large"] * 700 + [f"s{k}" for k in range(8)] * 100 + ["rare"]
    rows = [(k, " ".join(f"w{(k + j) % 50}" for j in range(50)), s) for k, s in enumerate(names)]
    alike = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sources, table = mixing.word_table(alike)
    found = stored(mixing.memberships(alike, sources, table), "memberships")
    for targets in (None, dict.fromkeys(sources, 1.0)):
        rate = mixing._fitted_rate(found, sources, targets)
        before, after = (found.agg(*[F.sum(F.expr(f"tokens * copies * member[{k}] * {r}")) for k in range(len(sources))]).first()
                         for r in ("1D", rate))
        weights = [x ** mixing.TEMPER if targets is None else 1.0 for x in before]
        assert list(after) == pytest.approx([sum(before) * w / sum(weights) for w in weights], rel=0.002)


def test_fingerprints_of_edited_texts(docs):
    rows = sorted((i, t or "") for i, t in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").collect())
    found = {r["doc_id"]: r for r in text_spots.fingerprints_after_edit(docs.dropDuplicates(["doc_id"])).collect()}
    for k, (i, text) in enumerate(rows):
        quarter, following = len(text) // 4, rows[(k + 1) % len(rows)][1]
        edited = text[:len(text) - quarter] + following[:quarter]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    sets = docs.where("doc_id < 9").select("doc_id", text_spots.spots(F.col("text")).alias("spots"))
    least = {}
    for i, spots in sorted(sets.collect()):
        least.setdefault(tuple(spots), i)
    want = {(a, b) for x, a in least.items() for y, b in least.items()
            if a < b and len(set(x) & set(y)) >= 0.8 * len(set(x) | set(y))}
    assert {(r["a"], r["b"]) for r in text_spots.alike(sets).collect()} == want


def test_empty_tables_give_no_rows(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    assert length_histogram.context_limits(length_histogram.encoded_lengths(nothing)).count() == 0
    assert toxicity.score(nothing, toxicity.learn(nothing, labels, F.lit(True))).count() == 0
    assert languages.predict(nothing, languages.learn(nothing, F.lit(True))).count() == 0
    assert personal_data.find_personal_data(nothing, personal_data.learn(nothing)).count() == 0
    assert mixing.mixing_rates(nothing).count() == 0
    assert text_spots.fingerprints_after_edit(nothing).count() == 0
    assert similar_vectors.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_every_document_meets_the_next_one_whatever_the_gaps_between_ids(spark, small_root):
    read_corpus(spark, small_root, "documents")
    ids = sorted(random.Random(6).sample(range(-10_000, 2 ** 40), 300) + list(range(50)))
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r["next_text"] for r in text_spots.with_next_text(rows).select("doc_id", "next_text").collect()}
    assert found == {i: f"text {j}" for i, j in zip(ids, ids[1:] + ids[:1])}
