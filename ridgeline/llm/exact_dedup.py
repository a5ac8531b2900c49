"""Exact duplicates by Grace hashing: partition by hash until each bucket fits a table of complete texts.

1. Every input task first folds its own copies, so a text that fills a
   third of the corpus leaves each task once.
2. The remaining texts are dealt into buckets by hash. Each bucket is read
   through an open-addressing table that compares whole texts. Copies of
   texts in the table cost no memory; texts that no longer fit are spilled.
3. Spilled texts are dealt again with another hash, until none is left.

The spill files are Parquet tables in the shared folder, so a lost executor
costs only its running tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.store import remove, stored, written
from ridgeline.sources.tables import fresh_dir

TABLE_BYTES = 128 << 20


class ContentTable:
    """Open-addressing hash table of texts, found by hash and confirmed by their complete content."""

    def __init__(self, room: int):
        self.room, self.used = room, 0
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.texts: list[bytes] = []

    def place(self, text: bytes) -> int:
        """Index of ``text``, added if there is room; -1 if it is neither present nor fits.

        An empty table takes any text. Room only shrinks, so a text once
        refused is refused each time it comes back.
        """
        h = xxhash.xxh3_64_intdigest(text)
        at = h & (len(self.slots) - 1)
        while (i := self.slots[at]) >= 0:
            if self.hashes[i] == h and self.texts[i] == text:
                return i
            at = (at + 1) & (len(self.slots) - 1)
        if self.texts and self.used + len(text) > self.room:
            return -1
        self.slots[at] = len(self.texts)
        self.hashes.append(h)
        self.texts.append(text)
        self.used += len(text) + 100
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return len(self.texts) - 1

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        for i, h in enumerate(self.hashes):
            at = h & (len(self.slots) - 1)
            while self.slots[at] >= 0:
                at = (at + 1) & (len(self.slots) - 1)
            self.slots[at] = i


_FOLDED = "doc_id long, first_id long, text_sha256 string, text binary"
_PLACED = "first_id long, root_id long, text binary"


def _fold(room: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, firsts, digests = ContentTable(room), [], []
        for batch in batches:
            ids, out = batch.column(0).to_pylist(), ([], [], [])
            for doc_id, text in zip(ids, batch.column(1)):
                text = text.as_buffer().to_pybytes()
                i = table.place(text)
                new = i == len(firsts)
                if new:
                    firsts.append(doc_id)
                    digests.append(hashlib.sha256(text).hexdigest())
                out[0].append(doc_id if i < 0 else firsts[i])
                out[1].append(hashlib.sha256(text).hexdigest() if i < 0 else digests[i])
                out[2].append(text if new or i < 0 else None)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out[0], pa.int64()), pa.array(out[1], pa.string()), pa.array(out[2], pa.binary())], ["doc_id", "first_id", "text_sha256", "text"])

    return fold


def _place(room: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, roots = ContentTable(room), []
        for batch in batches:
            firsts, found, spilled = batch.column(0).to_pylist(), [], []
            for first, text in zip(firsts, batch.column(1)):
                text = text.as_buffer().to_pybytes()
                i = table.place(text)
                if i == len(roots):
                    roots.append(first)
                found.append(None if i < 0 else roots[i])
                spilled.append(text if i < 0 else None)
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(found, pa.int64()), pa.array(spilled, pa.binary())], ["first_id", "root_id", "text"])

    return place


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents with identical texts; the largest ``doc_id`` of a group stays.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored and a null text counts as empty. Returns one row per
    document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. An empty table gives an empty result. ``table_bytes``
    bounds the texts that one task holds in memory.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    folder = fresh_dir(docs.sparkSession, "folded")
    folded = stored(texts.mapInArrow(_fold(table_bytes), _FOLDED), folder)
    rest = folded.where("text is not null").select("first_id", "text")
    levels = []
    while True:
        dealt = rest.repartition(F.xxhash64("text", F.lit(len(levels))))
        level = written(dealt.mapInArrow(_place(table_bytes), _PLACED), "bucket")
        levels.append(level.where("text is null").select("first_id", "root_id"))
        rest = level.where("text is not null").select("first_id", "text")
        if rest.isEmpty():
            break
    # every text has found its place: its copy need not outlast this call
    folded = written(folded.drop("text"), "first-ids")
    remove(docs.sparkSession, folder)
    roots = reduce(DataFrame.union, levels)
    counted = folded.groupBy("first_id").agg(F.max("doc_id").alias("top_id"), F.count("*").alias("copies"))
    groups = counted.join(roots, "first_id").groupBy("root_id").agg(F.max("top_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    members = folded.select("doc_id", "first_id", "text_sha256").join(roots.join(groups, "root_id"), "first_id")
    return members.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
