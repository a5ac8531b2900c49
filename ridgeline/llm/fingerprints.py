"""Near-duplicate documents by SimHash fingerprints, joined on a grid of bit counts.

1. Every text gets a 64-bit fingerprint: a bit is set if it is set in over
   half of the hashes of the text's word shingles. Documents with equal
   fingerprints are one member from here on.
2. A fingerprint is embedded as the number of set bits in each of 32 short
   segments. One differing bit moves one count by one, so the Manhattan
   distance of two embeddings never exceeds the number of differing bits.
3. Embeddings within ``distance`` are joined on grids. The segments are dealt
   into blocks, and each grid leaves out ``distance`` of the blocks. Two
   embeddings in range differ in at most ``distance`` segments, so at least
   one grid leaves out all blocks where they differ, and they share its cell.
4. Within a cell, the differing bits of the fingerprints themselves decide.
   Only links of a spanning forest leave the cell, so a large group yields as
   many links as it has members, not its square.

The search is exact: cells have no cap, and no pair in range is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.groups import components
from ridgeline.llm.shingles import mix
from ridgeline.llm.store import written

SEED = 42
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS
AT_ONCE = 1 << 14
SHORT_CELL = 32
CANDIDATES = 500
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, width: int = 4) -> int:
    """The SimHash of a text's ``width``-word shingles, repeats included; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A shingle is its words joined by spaces, hashed with XXH64; a
    text with fewer words has its whole sequence as its only shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest, total = xxhash.xxh64_intdigest, len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, AT_ONCE):
        cuts = zip(starts[at : min(at + AT_ONCE, total)].tolist(), ends[at + width - 1 : at + width - 1 + AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in cuts], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def embed(prints: np.ndarray) -> np.ndarray:
    """Set bits in each segment, one row per fingerprint."""
    shifts = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
    return np.bitwise_count(prints[:, None] >> shifts & np.uint64((1 << SEGMENT_BITS) - 1))


def block_count(members: int, distance: int) -> int:
    """Blocks the segments are dealt into: the fewest with under ``CANDIDATES`` unrelated members met by each one.

    Two random segments of two bits have equal counts with a chance of 3/8.
    """
    blocks = distance + 2
    while blocks < SEGMENTS and members * comb(blocks, distance) * 0.375 ** (SEGMENTS * (blocks - distance) / blocks) > CANDIDATES:
        blocks += 1
    return blocks


def _cells(blocks: int, distance: int):
    """Each member once per grid, with the key of its cell."""
    dealt = np.array_split(np.arange(SEGMENTS), blocks)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            counts = embed(prints.view(np.uint64)).astype(np.uint64)
            parts = [counts[:, block] @ (np.uint64(3) ** np.arange(len(block), dtype=np.uint64)) for block in dealt]
            for grid, chosen in enumerate(combinations(parts, blocks - distance)):
                key = mix(np.full(len(prints), grid + 1, np.uint64))
                for part in chosen:
                    key = mix(key ^ part + np.uint64(1))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0), batch.column(1)], ["cell", "print", "doc_id"])

    return cells


def forest(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links (positions) that connect what all pairs with up to ``distance`` differing bits would.

    A member found leaves the list of those still sought, so a group of near
    copies is crossed in few passes.
    """
    sought = np.arange(len(prints))
    while len(sought):
        reached, sought = [sought[0]], sought[1:]
        for at in reached:
            if not len(sought):
                break
            near = np.bitwise_count(prints[sought] ^ prints[at]) <= distance
            if near.any():
                found, sought = sought[near], sought[~near]
                reached.extend(found)
                yield from ((at, other) for other in found)


def _links(distance: int):
    """Links within cells; the rows of a cell follow one another."""

    def compare(cell: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        size = np.diff(np.append(first, len(cell)))
        a, b = [], []
        place = np.flatnonzero(np.repeat(size <= SHORT_CELL, size))
        for step in range(1, SHORT_CELL):  # all short cells at once: each member with the one ``step`` places on
            place = place[place + step < len(cell)]
            place = place[cell[place] == cell[place + step]]
            near = place[np.bitwise_count(prints[place] ^ prints[place + step]) <= distance]
            a.append(ids[near])
            b.append(ids[near + step])
        for start, members in zip(first[size > SHORT_CELL], size[size > SHORT_CELL]):
            pairs = np.array(list(forest(prints[start : start + members], distance)), np.int64).reshape(-1, 2) + start
            a.append(ids[pairs[:, 0]])
            b.append(ids[pairs[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()]
            last = int(np.searchsorted(new[0], new[0][-1]))  # the last cell may go on in the next batch
            if last or held and held[-1][0][-1] != new[0][0]:
                done = held + [[c[:last] for c in new]]
                yield compare(*(np.concatenate(c) for c in zip(*done)))
                held = []
            held.append([c[last:] for c in new])
        if held:
            yield compare(*(np.concatenate(c) for c in zip(*held)))

    return links


def _prints(width: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), width) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return prints


def similar_fingerprints(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, directly or through others.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``fingerprint`` (16
    lowercase hex digits) and ``component_id`` (the smallest ``doc_id`` of its
    group). Null and blank texts have the fingerprint zero and are grouped
    like any other; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = written(docs.mapInArrow(_prints(width), "doc_id long, print long"), "fingerprints")
    members = written(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "members")
    cells = members.mapInArrow(_cells(block_count(members.count(), distance), distance), "cell long, print long, doc_id long")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(distance), "a long, b long")
    groups = members.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = groups.select("print", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
