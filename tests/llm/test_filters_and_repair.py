"""Filter interactions, conversation repair and URL verdicts against plain Python on small made-up rows."""

import random
import re
from functools import lru_cache
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from navwright.llm import conversation_repair as repair
from navwright.llm import filter_audit, url_filter

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Least (cost, edits) over every edit of every turn; ``turns`` holds pairs of role initial and fault."""
    @lru_cache(None)
    def best(i, state, inserted):
        found = [(0, "")] if i == len(turns) and state in ("", "a") else []

        def offer(cost, edit, i, state, inserted=0):
            rest = best(i, state, inserted)
            found.extend([(cost + rest[0], edit + rest[1])] if rest else [])

        for role in "ua":
            if inserted < 3 and (state, role) in NEXT:
                offer(5, "I", i, role, inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            offer(2, "D", i + 1, state)
            if fault in ("none", "truncated"):
                extra = 5 if fault == "truncated" else 0
                if (state, initial) in NEXT:
                    offer(extra, "K", i + 1, initial)
                for role in "ua":
                    if (state, role) in NEXT:
                        offer(extra + 1, "R", i + 1, role)
        return min(found) if found else None

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    chance = random.Random(3)
    faults = ("none", "truncated", "blank", "duplicate")
    whole = [[(chance.choice("suauaua-"), chance.choice((*faults, "none", "none"))) for _ in range(chance.choice((1, 2, 3, 5, 9, 60)))]
             for _ in range(800)]
    whole.append([("u", "none"), ("a", "none")] * 40 + [("a", "truncated")])
    symbols = np.array(["sua-".index(i) + 4 * faults.index(f) for turns in whole for i, f in turns])
    starts = np.cumsum([0, *map(len, whole[:-1])])
    assert repair.cheapest_edits(symbols, starts) == [cheapest(tuple(turns)) for turns in whole]


def test_rules_expand_to_the_turns_they_replace():
    symbols = np.array([1, 2, 1, 2, 1, 2, 1, 1, 1, 1, 1, 2, 1, 2])
    owner = np.array([0] * 6 + [1] * 5 + [2] * 3)
    short, owners, rules = repair.compress(symbols, owner)
    def expand(s):
        return [s] if s < len(repair._TURNS) else [x for part in rules[s - len(repair._TURNS)] for x in expand(part)]
    for k in range(3):
        assert [x for s in short[owners == k].tolist() for x in expand(s)] == symbols[owner == k].tolist()
    assert len(short) < len(symbols)


def test_ropes_compare_like_their_texts():
    chance = random.Random(1)
    def rope(text):
        if len(text) < 3:
            return repair.Rope(text)
        cut = chance.randrange(1, len(text))
        return rope(text[:cut]) + rope(text[cut:])
    texts = ["".join(chance.choices("KD", k=chance.choice((0, 1, 6, 7)))) for _ in range(60)]
    assert all((rope(a) < rope(b)) == (a < b) and str(rope(a)) == a for a in texts for b in texts)


TURNS = [  # made-up chats with faults
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 5, "user", "More"), (1, 6, "assistant", "Yes!"),
    (2, 0, "user", "Who?"), (2, 0, "user", "Who?"), (2, None, None, None), (2, 1, "user", "Me."),
    (3, 0, "assistant", " \t"), (None, 1, "user", "No id."), (None, 2, "assistant", "None."), (4, 0, "assistant", "Only an answer."),
]


def test_repaired_turns_and_report(spark):
    turns = spark.createDataFrame([(*t, "x", 0) for t in TURNS], "conv_id long, turn long, role string, text string, audit string, place int")
    plans = repair.edit_plans(turns)
    got = {r["conv_id"]: r.asDict() for r in repair.repair_report(turns, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")).collect()}
    audits = {1: "KKDDK", 2: "DKDR", 3: "D", None: "KK", 4: "D", 9: ""}
    assert {k: r["audit"] for k, r in got.items()} == audits
    assert got[1]["gaps"] == 2 and got[1]["truncated"] == 1 and got[1]["cost"] == 4 and got[1]["illegal"] == 0
    assert (got[2]["blank"], got[2]["duplicate"], got[2]["illegal"], got[2]["gaps"]) == (1, 1, 3, 0)
    rows = {}
    for r in repair.repaired_turns(turns, plans).orderBy("conv_id", "place").collect():
        rows.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert rows[2] == [("user", "Who?"), ("assistant", "Me.")] and 3 not in rows and 4 not in rows
    for k, r in got.items():
        assert r["repaired_sha256"] == sha256("\n".join(f"{role}:{text}" for role, text in rows.get(k, [])).encode()).hexdigest()
    assert repair.repair_report(turns.limit(0)).collect() == []


def test_inserted_turns_reach_the_text(spark):
    turns = spark.createDataFrame([(1, k, r, f"{r} {k}.") for k, r in enumerate(["user", "assistant"] * 4 + ["system"])] + [
        (2, 0, "assistant", "One."), (2, 1, "user", "Two.")], "conv_id long, turn long, role string, text string")
    plans = spark.createDataFrame([(1, "K" * 8 + "D"), (2, "IKKI")], "conv_id long, audit string")
    rows = repair.repaired_turns(turns, plans).where("conv_id = 2").orderBy("place").collect()
    assert [(r["role"], r["text"]) for r in rows] == [("user", ""), ("assistant", "One."), ("user", "Two."), ("assistant", "")]


def test_filter_interactions_equal_removal_one_by_one(spark):
    chance = random.Random(8)
    words = [f"w{k}" for k in range(200)]
    texts = [None, "", " \t", "LOUD WORDS " * 40, "a b " * 60, "price $5", "long " * 20_000]
    texts += [" ".join(chance.choices(words, k=chance.choice((20, 60, 300)))) for _ in range(40)]
    texts += chance.choices(texts, k=30)
    rows = [(i, t, chance.choice(("web", "books", None, ""))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, part int, words string")
    first = {}
    for i, t, _ in rows:
        first.setdefault(t or "", i)
    failed = []
    for i, t, source in rows:
        t = t or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", t)
        checks = (len(own) < 50, 100 * len(set(own)) < 65 * len(own), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                  bool(re.search(r"[#$%&*|]", t)), first[t] < i)
        failed.append((source or "", {f for f, bad in zip("ABCDE", checks) if bad}, i % 3 == 0))
    flags = filter_audit.failures(docs)
    got = filter_audit.interactions(flags.withColumn("weighty", F.expr("doc_id % 3 = 0")), "ABCDE", ["weighty"]).collect()
    assert len(got) == 3 * 120 * 5
    want, by_filter = {}, {}
    for part in ("", "web", "books"):
        own = [f for f in failed if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                want[part, order, step] = (len(left), len(gone), sum(f in d[1] for d in own) - len(gone),
                                           sum(d[1] == {f} for d in own), sum(d[2] for d in gone))
                by_filter[part, f] = by_filter.get((part, f), 0) + len(gone)
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:8] for r in got} == want
    assert all(r["shapley"] == by_filter[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    assert filter_audit.interactions(flags.limit(0), "ABCDE").collect() == []


def test_repeated_rows_of_the_first_id_are_not_repeats(spark):
    docs = spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (2, "same", "s"), (None, "same", "s"), (None, "own", "s")],
                                 "doc_id long, text string, source string")
    assert sorted((r["doc_id"] or 9, r["E"]) for r in filter_audit.failures(docs).collect()) == [
        (1, False), (1, False), (2, True), (9, False), (9, True)]


URLS = {
    "http://Shop.Example.NET/en/1?q=://x": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
    "http://notexample.net": ("notexample.net", "", None, None),
    "https://a.b.org/fr/#top": ("a.b.org", "/fr/", "org/fr/", "allow"),
    "https://org?x=/fr/": ("org", "", None, None),
    "ftp://example.com/DE/\n/x": ("example.com", "/DE/\n/x", None, None),
    "no scheme.net/en/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
}


def test_rules_take_the_longest_fit(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = url_filter.judged(pages).orderBy("page_id").collect()
    assert len(rows) == len(URLS)
    for row, (host, path, rule, verdict) in zip(rows, URLS.values()):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule) and row["verdict"] in (verdict or "allow", verdict or "block")
    assert url_filter.judged(pages.limit(0)).collect() == []


def test_models_tell_unseen_urls_apart(spark):
    chance = random.Random(4)
    good, bad = ["garden", "museum", "library", "river"], ["casino", "pills", "jackpot", "bonus"]
    def url(words, site):
        return f"http://{chance.choice(words)}{chance.randrange(99)}.{site}/{chance.choice(words)}-{chance.choice(words)}"
    urls = [url(good, "good.test") for _ in range(300)] + [url(bad, "bad.test") for _ in range(300)]
    urls += [url(good, "new.test") for _ in range(50)] + [url(bad, "new.test") for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judged(pages, [("good.test/", "allow"), ("bad.test/", "block")]).where("rule IS NULL").collect()
    right = sum((r["verdict"] == "allow") == (r["page_id"] < 650) for r in judged)
    assert len(judged) == 100 and right >= 95


def test_log_likelihoods_are_distributions():
    counts = np.random.default_rng(2).integers(0, 3, [url_filter.SYMBOLS] * url_filter.GRAM) * (np.arange(url_filter.SYMBOLS) % 5 == 0)[:, None, None, None]
    assert np.allclose(np.exp(url_filter.log_likelihoods(counts)).sum(axis=-1), 1)


@pytest.mark.parametrize("verdict", ["allow", "block"])
def test_one_kind_of_ruling_accepts_the_rest(spark, verdict):
    pages = spark.createDataFrame([(1, "http://a.test/x"), (2, "http://b.other/x")], "page_id long, url string")
    assert url_filter.judged(pages, [("test/", verdict)]).where("page_id = 2").first()["verdict"] == "allow"
