"""Repair of conversations: the cheapest edits that leave an optional system turn and pairs of user and assistant turns.

Every turn becomes a symbol for its role and fault. What a run of turns can
do is a matrix: for each state before and after it (nothing yet, after a
system, a user or an assistant turn) the least cost, and the edits that reach
it. Matrices of neighbouring runs combine by a min-plus product. Re-Pair
replaces frequent pairs of symbols by a rule in all conversations of a batch,
so that a run that many share, or one repeats, is combined once. Edits are ropes, joined
and compared without writing them out.

Costs: keep 0, give the user's or assistant's role 1, delete 2, insert an
empty turn 5, and 5 more for a truncated turn that stays. Blank and repeated turns must be deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from navwright.llm.tables import small_batches, stored

#: Conversations are compressed together until they hold this many turns.
BATCH_TURNS = 1 << 17
KEEP, REROLE, DELETE, INSERT = "KRDI"
RENAMED, DELETED, INSERTED, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

_INITIALS, _FAULTS = "sua", ("none", "truncated", "blank", "duplicate")
_OTHER = len(_INITIALS)
#: States of the wanted pattern: nothing yet, after system, after user, after assistant; and their successors.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: How many inserted turns lead from a state to a complete conversation.
_MISSING = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Rope:
    """Text as a leaf or as two joined ropes, with a hash of its characters that does not depend on where it was joined."""

    __slots__ = ("text", "left", "right", "length", "hash", "power")
    _BASE, _PRIME = 1_000_003, (1 << 61) - 1

    def __init__(self, text: str = "", left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if left is None:
            self.length, self.hash = len(text), 0
            for c in text:
                self.hash = (self.hash * self._BASE + ord(c)) % self._PRIME
            self.power = pow(self._BASE, len(text), self._PRIME)
        else:
            self.length, self.power = left.length + right.length, left.power * right.power % self._PRIME
            self.hash = (left.hash * right.power + right.hash) % self._PRIME

    def __add__(self, other: Rope) -> Rope:
        return other if not self.length else self if not other.length else Rope(left=self, right=other)

    def __str__(self) -> str:
        out, left = [], [self]
        while left:
            rope = left.pop()
            if rope.left is None:
                out.append(rope.text)
            else:
                left += (rope.right, rope.left)
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        a, b = [self], [other]
        while a and b:
            x, y = a.pop(), b.pop()
            if x is y or (x.length == y.length and x.hash == y.hash):
                continue
            if x.left is None and y.left is None:
                n = min(x.length, y.length)
                if x.text[:n] != y.text[:n]:
                    return x.text < y.text
                a += [Rope(x.text[n:])] if x.length > n else []
                b += [Rope(y.text[n:])] if y.length > n else []
            elif y.left is None or (x.left is not None and x.length >= y.length):
                a += (x.right, x.left)
                b.append(y)
            else:
                a.append(x)
                b += (y.right, y.left)
        return not a and bool(b)


#: Per state before and after, the least cost and its edits.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _offer(matrix: Matrix, states: tuple[int, int], cost: int, *edits: Rope) -> None:
    """Take the edits if they cost less than those known, or as much and come first in ASCII order."""
    known = matrix.get(states)
    if known is None or cost <= known[0]:
        joined = edits[0] if len(edits) == 1 else edits[0] + edits[1]
        if known is None or cost < known[0] or joined < known[1]:
            matrix[states] = cost, joined


def _turn_matrix(symbol: int) -> Matrix:
    """What one turn can do, with the inserted turns before it."""
    initial, fault = (_INITIALS + "-")[symbol % 4], _FAULTS[symbol // 4]
    matrix: Matrix = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            cost, edits = INSERTED * inserted, INSERT * inserted
            _offer(matrix, (before, state), cost + DELETED, Rope(edits + DELETE))
            if fault in ("none", "truncated"):
                cost += TRUNCATED * (fault == "truncated")
                if (state, initial) in _NEXT:
                    _offer(matrix, (before, _NEXT[state, initial]), cost, Rope(edits + KEEP))
                for role in ROLES:
                    if (state, role) in _NEXT:
                        _offer(matrix, (before, _NEXT[state, role]), cost + RENAMED, Rope(edits + REROLE))
            state = _ASSISTANT if state == _USER else _USER
    return matrix


def _product(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: ``a``'s turns followed by ``b``'s."""
    out: Matrix = {}
    for (before, between), (cost, edits) in a.items():
        for after in range(4):
            if (between, after) in b:
                more, rest = b[between, after]
                _offer(out, (before, after), cost + more, edits, rest)
    return out


_TURNS = [_turn_matrix(s) for s in range(4 * len(_FAULTS))]


def compress(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Re-Pair over all sequences at once; rules never cross from one ``owner`` to the next.

    Each round replaces the pairs at least half as frequent as the most
    frequent one, until no pair occurs twice. Rule k is the symbol ``len(_TURNS) + k``.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        codes = np.where(owner[1:] == owner[:-1], symbols[:-1] << 32 | symbols[1:], -1)
        pairs, counts = np.unique(codes[codes >= 0], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        pairs = pairs[counts >= max(2, counts.max() / 2)]
        which = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        hits = np.flatnonzero(pairs[which] == codes)
        run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2 == 0]
        symbols = symbols.copy()
        symbols[hits] = len(_TURNS) + len(rules) + which[hits]
        rules += [(int(p) >> 32, int(p) & 0xFFFFFFFF) for p in pairs]
        symbols, owner = np.delete(symbols, hits + 1), np.delete(owner, hits + 1)
    return symbols, owner, rules


def cheapest_edits(symbols: np.ndarray, starts: np.ndarray) -> list[tuple[int, str]]:
    """Cost and edits, one letter each, of the sequences of turn symbols that begin at ``starts``."""
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(symbols))))
    symbols, owner, rules = compress(symbols.astype(np.int64), owner)
    matrices = list(_TURNS)
    for a, b in rules:
        matrices.append(_product(matrices[a], matrices[b]))
    known: dict[bytes, tuple[int, str]] = {}
    out = []
    for own in np.split(symbols, np.flatnonzero(np.diff(owner)) + 1):
        key = own.tobytes()
        if key not in known:
            reached: Matrix = {(_START, _START): (0, Rope())}
            for symbol in own.tolist():
                reached = _product(reached, matrices[symbol])
            whole: Matrix = {}
            for (_, state), (cost, edits) in reached.items():
                _offer(whole, (_START, _START), cost + INSERTED * _MISSING[state], edits, Rope(INSERT * _MISSING[state]))
            known[key] = whole[_START, _START][0], str(whole[_START, _START][1])
        out.append(known[key])
    return out


def _in_order(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The turns with nulls as empty texts and a digest of role and text, and the order of a conversation's turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))), [
            F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def edit_plans(turns: DataFrame) -> DataFrame:
    """Per ``conv_id`` its faults and the cheapest edits (``cost``, and ``audit`` with a letter for each).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A conversation runs by turn, nulls first, ties by role and a
    digest of the text. A turn's first fault counts: ``blank`` (no visible
    character), ``duplicate`` (an earlier turn has its role and text) or
    ``truncated`` (the last visible character is none of ``.!?``). ``gaps``
    are turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles may not follow each other. The audit reads K keep, R change the
    role, D delete, I insert; of equally cheap ones it is the first in ASCII order.
    """
    rows, order = _in_order(turns)
    visible = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    initial = F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1).when(
        F.startswith("role", F.lit("a")), 2).otherwise(_OTHER)
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first()))
    coded = rows.select("conv_id", "turn", "role", "digest", initial.alias("initial"), visible.alias("visible")).select(
        "conv_id", "turn", "role", "digest", "initial", F.when(F.col("visible") == "", 2).when(
            F.substring("visible", -1, 1).isin(".", "!", "?"), 0).otherwise(1).alias("fault")).repartition("conv_id")
    symbol = F.col("initial") + 4 * F.when((F.col("fault") < 2) & (seen > 1), 3).otherwise(F.col("fault"))
    ordered = coded.withColumn("symbol", symbol).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))).select(
            "conv_id", "turn", "symbol", "place").sortWithinPartitions("conv_id", "place")
    schema = turns.select("conv_id").schema.add("audit", "string")
    for c in _COUNTS:
        schema = schema.add(c, "long")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            begins = np.flatnonzero(batch.column(3).to_numpy() == 1)
            if waiting and len(begins) and sum(b.num_rows for b in waiting) + begins[-1] >= BATCH_TURNS:
                yield _plans([*waiting, batch.slice(0, begins[-1])], schema.names)
                waiting = [batch.slice(begins[-1])]
            else:
                waiting.append(batch)
        if any(b.num_rows for b in waiting):
            yield _plans(waiting, schema.names)

    return ordered.mapInArrow(plan, schema)


def _plans(batches: list[pa.RecordBatch], names: list[str]) -> pa.RecordBatch:
    """Faults and cheapest edits of whole conversations, whose turns come in order."""
    conv_id, turn, symbol, place = (c.combine_chunks() for c in pa.Table.from_batches(batches).columns)
    symbol, starts = symbol.to_numpy().astype(np.int64), np.flatnonzero(place.to_numpy() == 1)
    numbered, turn = ~turn.is_null().to_numpy(zero_copy_only=False), turn.fill_null(0).to_numpy()
    first = np.zeros(len(symbol), bool)
    first[starts] = True
    new = numbered & (first | ~np.roll(numbered, 1) | (turn != np.roll(turn, 1)))
    limits = np.iinfo(np.int64)
    low = np.minimum.reduceat(np.where(numbered, turn, limits.max), starts)
    high = np.maximum.reduceat(np.where(numbered, turn, limits.min), starts)
    distinct = np.add.reduceat(new.astype(np.int64), starts)
    gaps = np.where(distinct > 0, high - np.where(distinct > 0, low, 0) + 1 - distinct, 0)
    fault, role = symbol // 4, symbol % 4
    previous = np.roll(role, 1)
    follows = ((previous == 0) & (role == 1)) | ((previous == 1) & (role == 2)) | ((previous == 2) & (role == 1))
    counts = [np.add.reduceat(x.astype(np.int64), starts) for x in (fault == 2, fault == 3, fault == 1, ~first & ~follows)]
    costs, audits = zip(*cheapest_edits(symbol, starts))
    return pa.RecordBatch.from_arrays(
        [conv_id.take(pa.array(starts)), pa.array(audits, pa.string()), pa.array(gaps), *map(pa.array, counts),
         pa.array(costs, pa.int64())], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as ``conv_id``, ``place`` (from 1), ``role`` and ``text``.

    The rows of a conversation lie together and in order within one
    partition. A task holds a conversation's edits and one batch of its texts at a time.
    """
    rows, order = _in_order(turns)
    both = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *order).select("conv_id", "audit", "role", "text")
    schema = turns.select("conv_id").schema.add("place", "long").add("role", "string").add("text", "string")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_edited(_rows(batches)), schema.names, kind)

    kind = to_arrow_type(schema[0].dataType)
    return both.mapInArrow(repair, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in small_batches(batches, 2000):
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most 2000; ``kind`` is the type of the first column."""
    while chunk := list(islice(rows, 2000)):
        first, *rest = zip(*chunk)
        yield pa.RecordBatch.from_arrays([pa.array(first, kind), *map(pa.array, rest)], names)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns, given for each conversation its edits and then its turns."""
    edits, done, last, place, system = "", 0, 0, 0, 0
    for conv_id, audit, role, text in rows:
        if audit is not None:
            edits, done, last, place, system = audit, 0, len(audit.rstrip(INSERT)), 0, 0
            continue
        while True:
            edit, done = edits[done], done + 1
            if edit != DELETE:
                place += 1
                if place == 1 and edit == KEEP and role.startswith("s"):
                    system = 1
                yield (conv_id, place, role if edit == KEEP else ROLES["au"[(place - system) % 2]],
                       "" if edit == INSERT else text)
            if done == len(edits) or (edit != INSERT and done < last):
                break


def checksums(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of ``role:text`` lines, for rows as :func:`repaired_turns` orders them."""
    schema = repaired.select("conv_id").schema.add("repaired_sha256", "string")
    kind = to_arrow_type(schema[0].dataType)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_digests(_rows(batches)), schema.names, kind)

    return repaired.mapInArrow(digest, schema)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, state = None, None
    for conv_id, place, role, text in rows:
        if place == 1:
            if state:
                yield current, state.hexdigest()
            current, state = conv_id, hashlib.sha256()
        else:
            state.update(b"\n")
        state.update(f"{role}:{text}".encode())
    if state:
        yield current, state.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and the digest of the repaired text per conversation.

    ``conversations`` may name more ``conv_id`` than ``turns`` has; they get
    zeros, no edits and the digest of the empty text, as does a conversation left without turns.
    """
    plans = stored(edit_plans(turns), "edit-plans")
    sums = checksums(repaired_turns(turns, plans))
    every = plans.unionByName(sums, allowMissingColumns=True)
    if conversations is not None:
        every = every.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return every.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in _COUNTS], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
