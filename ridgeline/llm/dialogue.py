"""Repair of conversations whose turns were lost, blanked, repeated or cut.

A sound conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn. The cheapest edits that make one are found
turn by turn: for each role the result may end with, the best edits so far are
kept. Edits are linked nodes that share their prefixes, so a long conversation
costs a few nodes a turn instead of copies of all edits. Of equally cheap
edits the least text wins; the two are compared at the end of their longest
common prefix, which ancestors at distances of powers of two and rolling
hashes of the prefixes find in few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
LEGAL = {"su", "ua", "au"}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
MODULUS, BASE = (1 << 61) - 1, 1_000_003
SPACE = " \t\n\r\x0b\x0c"
IN_MEMORY = 1 << 24
REMEMBERED_TURNS = 32


class Edit:
    """The last of a row of edits; ``up[k]`` is the row without its last 2^k edits."""

    __slots__ = ("kind", "length", "hash", "up")

    def __init__(self, before: Edit | None, kind: str):
        self.kind = kind
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + ord(kind)) % MODULUS if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def first(self, length: int) -> Edit:
        """The first ``length`` edits."""
        at = self
        while at.length > length:
            at = at.up[(at.length - length).bit_length() - 1]
        return at

    def text(self) -> str:
        kinds, at = [], self
        while at.up:
            kinds.append(at.kind)
            at = at.up[0]
        return "".join(reversed(kinds))


def less(a: Edit, b: Edit) -> bool:
    """Whether the edits of ``a`` come before those of ``b`` as text."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.hash != y.hash:
        for k in reversed(range(len(x.up))):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
        order = (x.kind, y.kind)
        x, y = x.up[0], y.up[0]
    else:
        order = (a.length, b.length)
    while x is not y:  # equal hashes of unshared edits: look for an earlier difference
        if x.kind != y.kind:
            order = (x.kind, y.kind)
        x, y = x.up[0], y.up[0]
    return order[0] < order[1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and text of the best edits; ``turns`` has two characters a turn, the role's initial and the fault."""
    best: dict[str, tuple[int, Edit]] = {}

    def offer(ends: str, cost: int, before: Edit, kind: str) -> None:
        cost += COST[kind]
        if ends not in best or cost <= best[ends][0]:
            edit = Edit(before, kind)
            if ends not in best or cost < best[ends][0] or less(edit, best[ends][1]):
                best[ends] = (cost, edit)

    def insert() -> None:
        for ends in sorted(best, key=lambda e: best[e][0]):  # two insertions in a row reach every role
            offer(NEXT[ends], *best[ends], INSERT)
        for ends in ("u", "a"):
            if ends in best:
                offer(NEXT[ends], *best[ends], INSERT)

    best[""] = (0, Edit(None, ""))
    insert()
    for role, fault in zip(turns[::2], turns[1::2]):
        before, best = best, {}
        for ends, (cost, edits) in before.items():
            offer(ends, cost, edits, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += fault == TRUNCATED
            if role == NEXT[ends] or role == "s" and ends == "":
                offer(role, cost, edits, KEEP)
            offer(NEXT[ends], cost, edits, REROLE)
        insert()
    cost, edits = best[""]
    if "a" in best and (best["a"][0] < cost or best["a"][0] == cost and less(best["a"][1], edits)):
        cost, edits = best["a"]
    return cost, edits.text()


_remembered = lru_cache(maxsize=1 << 16)(cheapest_edits)


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits ``audit`` leave or add."""
    ends = ""
    for kind in audit:
        role, text = ("", "") if kind == INSERT else next(turns)
        if kind == DELETE:
            continue
        ends = role[:1] if kind == KEEP else NEXT[ends]
        yield role if kind == KEEP else {"u": "user", "a": "assistant"}[ends], text


def _fault(role: str, text: str, seen: set[bytes]) -> str:
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    told = text.rstrip(SPACE)
    fault = BLANK if not told else DUPLICATE if key in seen else SOUND if told[-1] in ".!?" else TRUNCATED
    seen.add(key)
    return fault


def _repair(rows: Iterator[tuple]) -> tuple:
    """The result of one conversation; texts beyond ``IN_MEMORY`` bytes wait in a temporary file of this task."""
    seen: set[bytes] = set()
    numbers, distinct, latest = [], 0, None
    roles, faults, sizes = [], [], []
    with SpooledTemporaryFile(IN_MEMORY) as texts:
        for _, real, turn, role, text in rows:
            if not real:
                continue
            if turn is not None:
                numbers = [numbers[0] if numbers else turn, turn]
                distinct, latest = distinct + (turn != latest), turn
            role, text = " " if role is None else role, " " if text is None else text
            roles.append(role)
            faults.append(_fault(role, text, seen))
            sizes.append(texts.write(text.encode("utf-8", "surrogatepass")))
        initials = [role[:1] or " " for role in roles]
        pattern = "".join(map("".join, zip(initials, faults)))
        cost, audit = (_remembered if len(roles) <= REMEMBERED_TURNS else cheapest_edits)(pattern)
        texts.seek(0)
        digest, mark = hashlib.sha256(), b""
        for role, text in repaired_turns(audit, ((role, texts.read(size)) for role, size in zip(roles, sizes))):
            digest.update(mark + role.encode("utf-8", "surrogatepass") + b":")
            digest.update(text or b"")
            mark = b"\n"
    gaps = numbers[1] - numbers[0] + 1 - distinct if numbers else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit, digest.hexdigest()


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its turns follow one another, over any number of batches."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kind = None

    def rows() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 1024):
                yield from zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns))

    def packed(done: list[tuple]) -> pa.RecordBatch:
        types = [kind] + [pa.int64()] * 6 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    done: list[tuple] = []
    for conversation, turns in groupby(rows(), key=lambda row: row[0]):
        done.append((conversation, *_repair(turns)))
        if len(done) == 1024:
            yield packed(done)
            done = []
    if done:
        yield packed(done)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and
    ``text``; other columns are ignored. Turns are taken by number, nulls
    first; those with one number by role and text. A null role or text is
    read as one space. ``conversations`` may name, by ``conv_id``, those that
    belong in the result even if they have no turns left.

    Returns per conversation: ``gaps`` (missing numbers between the first and
    last turn), ``blank``, ``duplicate`` (role and text seen before) and
    ``truncated`` turns (no final ``.``, ``!`` or ``?``), each turn counted
    under the first that applies; ``illegal`` pairs of adjacent roles; the
    ``cost`` and initials of the edits (``audit``: keep, rerole, delete,
    insert); and ``repaired_sha256`` of the repaired ``role:text`` lines. A
    conversation without turns has zeros, an empty audit and the digest of an
    empty text. No rows give an empty result.
    """
    rows = turns.select("conv_id", F.lit(True).alias("real"), F.col("turn").cast("long"), "role", "text")
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named.withColumn("real", F.lit(False)), allowMissingColumns=True)
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    together = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return together.mapInArrow(_repairs, f"{key}, {counts}, audit string, repaired_sha256 string")
