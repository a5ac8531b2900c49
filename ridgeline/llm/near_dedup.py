"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

1. Every text becomes its set of word shingles and a MinHash signature
   whose coordinates all come from two permutations (``shingles.py``).
   Texts with equal sets are one class from here on, so a text copied many
   times costs one member.
2. Signatures are cut into bands; classes that share a band's values meet
   in a bucket. Buckets with the same members count once.
3. Within a bucket, classes are linked where the full shingle sets are
   similar enough. A pair whose classes are already joined there is not
   compared, and only the links of a spanning forest leave the bucket, so
   a large group yields as many links as it has members, not its square.
   Buckets too large for one task are cut into blocks, and every two
   blocks meet in a task of their own.
4. Connected groups of the links are the result.

The chance that banding misses a pair at the threshold is under
``MISS``; no bucket, partner or text length is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.groups import components
from ridgeline.llm.shingles import shingle_sets, signatures
from ridgeline.llm.store import written

MISS = 1e-5
LENGTH = 100
ROWS_AT_ONCE = 512
BLOCK_MEMBERS, BLOCK_SHINGLES = 2_000, 2_000_000
COLUMNS = 1 << 14


def band_rows(percent: int, length: int = LENGTH) -> int:
    """Coordinates per band: as many as keep the chance of a miss at ``percent`` similarity under ``MISS``."""
    t = percent / 100
    return max(r for r in range(1, length + 1) if r == 1 or (1 - t**r) ** (length // r) <= MISS)


def _profiles(width: int, rows: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                sets = shingle_sets(batch.column(1), width)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list[bytes | None] = [None] * len(sets)
                bands: list[np.ndarray | None] = [None] * len(sets)
                if full:
                    signed = signatures([sets[i] for i in full], LENGTH)
                    for i, row in zip(full, signed):
                        keys[i] = xxhash.xxh3_128_digest(sets[i].tobytes())
                        bands[i] = np.array([xxhash.xxh3_64_intdigest(row[b : b + rows].tobytes()) for b in range(0, LENGTH - rows + 1, rows)], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return profile


def forest(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same ids as all pairs with ``percent`` similarity or more would.

    Shingles held by several sets become columns of a bit matrix, so one
    pass of AND and bit counts gives a set's overlap with all earlier ones.
    """
    n, sizes = len(ids), np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    row, column = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(holders > 1) - 1)[column][shared]
    both = np.zeros((n, n), np.int64)
    for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        here = (column >= low) & (column < low + COLUMNS)
        bits = np.zeros((n, COLUMNS), bool)
        bits[row[here], column[here] - low] = True
        packed = np.packbits(bits[:, : int(column[here].max()) - low + 1], axis=1)
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
        for i in range(1, n):
            both[i, :i] += np.bitwise_count(packed[:i] & packed[i]).sum(axis=1, dtype=np.int64)
    both += both.T
    alike = (100 * both >= percent * (sizes[:, None] + sizes - both)) & (both > 0)
    links, new = [], np.ones(n, bool)
    for root in range(n):
        reached = [root] if new[root] else []
        new[root] = False
        for i in reached:
            found = np.flatnonzero(alike[i] & new)
            new[found] = False
            reached.extend(found.tolist())
            links.extend((ids[i], ids[j]) for j in found)
    return links


def _linked(width: int, percent: int):
    def linked(group: pa.Table) -> pa.Table:
        sets = [s for chunk in group.column("text").chunks for s in shingle_sets(chunk, width)]
        links = forest(group.column("doc_id").to_pylist(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return linked


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % similar (Jaccard).

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of its group) and ``kept``
    (true for that document). Null and blank texts have no shingles and
    stand alone; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = written(docs.mapInArrow(_profiles(width, band_rows(percent)), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "profiles")
    classes = profiles.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    single = profiles.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    banded = single.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    buckets = (
        banded.groupBy("band", "value")
        .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.expr("bit_xor(xxhash64(doc_id))").alias("who"))
        .where("members > 1")
        .groupBy("members", "shingles", "low", "high", "who")
        .agg(F.min(F.struct("band", "value")).alias("at"))
        .select("at.*", F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    own = F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")
    other = F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b <> own))")
    members = (
        banded.join(buckets, ["band", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(other))
        .select("doc_id", "band", "value", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    links = members.join(docs, "doc_id").groupBy("band", "value", "one", "two").applyInArrow(_linked(width, percent), "a long, b long")
    joined = components(links)
    groups = classes.join(joined.withColumnRenamed("node", "first"), "first", "left").where("copies > 1 or component is not null")
    groups = groups.select("set_key", F.coalesce("component", "first").alias("component"))
    out = profiles.join(groups, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
