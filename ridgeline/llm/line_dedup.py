"""Removing lines that repeat across documents, changed lines included.

1. Lines are normalised; equal ones are one line from here on.
2. Each has a SimHash of its words: similar lines differ in few bits.
3. One changed word already moves many bits of a short line's SimHash, so the
   blocks that lines are joined on are hashed apart: each is the SimHash of two
   pairs of neighbouring words, which a ranking of its own picks. A change
   elsewhere leaves the block as it is, and similar lines keep at least one of
   the blocks nearly always. The lines of a bucket are compared with its
   smallest one; what then is in different groups is compared directly. So a
   large group of similar lines costs one comparison a line, not one a pair.
4. Pairs whose SimHashes are not too far apart are checked by edit distance.
5. Of each connected group, the first occurrence stays.

Hashes and buckets are read in Arrow batches, since summing the bits of every
word row by row costs more than all the rest. Texts are fetched only for lines
whose hashes are close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.groups import components
from ridgeline.llm.shingles import mix, word_hashes
from ridgeline.llm.store import written

BITS = 64
BLOCKS = 8
ROWS_AT_ONCE = 1024
_LAST = np.uint64(2**64 - 1)
_EVERY_BYTE = np.uint64(0x0101010101010101)


def normal_line(line: Column) -> Column:
    """Lower case, with one space for everything but letters and digits."""
    # single spaces between words match nothing, which saves most replacements
    return F.trim(F.regexp_replace(F.lower(line), r" *[^\p{L}\p{N} ][^\p{L}\p{N}]*| {2,}", " "))


def line_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHashes of lines, from the hashes of all their words and the index of each line's first word.

    A bit is set if more than half of the line's words have it. One sum
    counts eight bits, each in a byte of its own, over up to 255 words.
    """
    size = np.diff(np.append(first, len(words)))
    pieces = np.flatnonzero((np.arange(len(words)) - np.repeat(first, size)) % 255 == 0)
    ones = np.stack([np.add.reduceat((words >> np.uint64(i)) & _EVERY_BYTE, pieces) for i in range(8)], axis=1)
    ones = ones.view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1).astype(np.int64)
    ones = np.add.reduceat(ones, np.searchsorted(pieces, first), axis=0)
    return np.packbits(2 * ones.reshape(-1, BITS) > size[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def line_blocks(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BLOCKS`` join keys per line, from the same input as ``line_hashes``.

    A block ranks the line's pairs of neighbouring words anew and is the
    SimHash of the two lowest: the bits that both have. A line of one word
    has that word as its only pair.
    """
    size = np.diff(np.append(first, len(words)))
    pairs = mix(words + np.append(words[1:], np.uint64(0)) * np.uint64(3))
    ends = first + size - 1
    # no pair reaches into the next line: its last word takes the pair before it
    pairs[ends] = np.where(size > 1, pairs[ends - 1], mix(words[ends]))
    out = np.empty((len(first), BLOCKS), np.uint64)
    for block in range(BLOCKS):
        ranks = (pairs ^ np.uint64(0x9E3779B97F4A7C15 * (block + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        lowest = np.minimum.reduceat(ranks, first)
        ranks[ranks == np.repeat(lowest, size)] = _LAST
        out[:, block] = mix((mix(lowest) & mix(np.minimum.reduceat(ranks, first))) + np.uint64(block))
    return out.view(np.int64)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            words, first = word_hashes(batch.column(3))
            full = np.flatnonzero(np.diff(first))
            if len(full):
                ids = [batch.column(i).take(pa.array(full)) for i in range(3)]
                blocks = line_blocks(words, first[full])
                blocks = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BLOCKS), pa.array(blocks.ravel()))
                yield pa.RecordBatch.from_arrays([*ids, pa.array(line_hashes(words, first[full])), blocks], ["doc_id", "line_no", "key", "simhash", "blocks"])


def simhashes(docs: DataFrame) -> DataFrame:
    """One row per line with letters or digits: ``doc_id``, ``line_no``, ``key`` (hash of the normalised line), ``simhash`` and ``blocks``."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", normal_line(F.col("line")).alias("normal"))
    lines = lines.select("doc_id", "line_no", F.xxhash64("normal"), "normal")
    return lines.mapInArrow(_hash_lines, "doc_id long, line_no int, key long, simhash long, blocks array<long>")


def _mark_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with ``marks``, one character per word, and the length of their ``longest`` word."""
    for batch in batches:
        words, first = word_hashes(batch.column(1))
        marks = (words % np.uint64(20_000) + np.uint64(0x4E00)).astype("<u2")
        marks = [marks[low:high].tobytes().decode("utf-16-le") for low, high in zip(first[:-1], first[1:])]
        longest = [max(map(len, line.split(" "))) for line in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.string()), pa.array(longest, pa.int32())], ["key", "line", "marks", "longest"])


def _with_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, all but the first of each bucket, next to that first one."""
    last = None
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
        if not len(rows):
            continue
        if last is not None:  # the head of the bucket that the previous batch ended in
            rows = np.concatenate((last, rows))
        new = np.append(True, rows[1:, 0] != rows[:-1, 0])
        head = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        last = rows[head[-1:]]
        member, head = rows[~new], rows[head[~new], 1:]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*member.T, *head.T)], ["bucket", "key", "simhash", "head", "head_simhash"])


def close(one: str, two: str, distance: int) -> Column:
    """Whether two hashes differ in ``distance`` bits at most."""
    return F.bit_count(F.col(one).bitwiseXOR(F.col(two))) <= distance


def alike(docs: DataFrame, hashed: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose lines are ``percent`` % alike."""
    involved = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    firsts = written(hashed.join(involved, "key").select("key", "first.*"), "firsts")
    texts = docs.select("doc_id", F.split("text", "\n").alias("lines")).join(firsts, "doc_id")
    texts = texts.select("key", normal_line(F.get("lines", F.col("line_no"))).alias("line"))
    texts = written(texts.mapInArrow(_mark_words, "key long, line string, marks string, longest int"), "lines")
    one, two = (texts.select(F.col("key").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in texts.columns[1:])) for k in "ab")
    most = f"greatest(length(line_a), length(line_b)) * {100 - percent} div 100"
    # lines that share a passage only are told by their words, without comparing letters
    related = "levenshtein(marks_a, marks_b, cast(greatest(length(marks_a), length(marks_b)) div 2 as int)) >= 0"
    # changing a word takes at most its letters and a space, so few changed words settle most pairs at a fraction of the cost;
    # for the others the cost grows with the distance allowed, so few changes are tried first
    by_word = f"levenshtein(marks_a, marks_b, cast({most} div (greatest(longest_a, longest_b) + 1) as int)) >= 0"
    few = [f"({most} > {edits} and levenshtein(line_a, line_b, {edits}) >= 0)" for edits in (8, 64, 512)]
    within = " or ".join([by_word, *few, f"levenshtein(line_a, line_b, cast({most} as int)) >= 0"])
    return pairs.join(one, "a").join(two, "b").where(f"{related} and ({within})").select("a", "b")


def similar_lines(docs: DataFrame, hashed: DataFrame, distance: int, percent: int) -> DataFrame:
    """``node`` (a line's key) and ``component`` for all lines that are similar to another, directly or through others."""
    keyed = hashed.select(F.explode("blocks").alias("bucket"), "key", "simhash")
    keyed = keyed.repartition("bucket").sortWithinPartitions("bucket", "key")
    members = written(keyed.mapInArrow(_with_heads, "bucket long, key long, simhash long, head long, head_simhash long"), "members")
    star = members.where(close("simhash", "head_simhash", distance)).select(F.col("head").alias("a"), F.col("key").alias("b")).distinct()
    star = written(star, "pairs")
    links = written(alike(docs, hashed, star, percent), "links")
    groups = components(links)
    # a bucket of two lines is settled; in larger ones, lines left in different groups may still be similar
    larger = written(members.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    members = members.join(larger, "bucket")
    members = members.select("bucket", "key", "simhash").union(members.select("bucket", "head", "head_simhash").distinct())
    labelled = members.join(groups, members.key == groups.node, "left").select("bucket", "key", "simhash", F.coalesce("component", "key").alias("label"))
    labelled = written(labelled, "labelled")
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("bucket")
    labelled = labelled.join(mixed, "bucket")
    other = labelled.select("bucket", F.col("key").alias("b"), F.col("simhash").alias("other"), F.col("label").alias("apart"))
    near = (F.col("label") < F.col("apart")) & close("simhash", "other", distance)
    rest = labelled.join(other, "bucket").where(near).select(F.least("key", "b").alias("a"), F.greatest("key", "b").alias("b")).distinct()
    rest = written(rest.join(star, ["a", "b"], "left_anti"), "pairs")
    if rest.isEmpty():
        return groups
    more = written(alike(docs, hashed, rest, percent), "links")
    return groups if more.isEmpty() else components(links.union(more))


def drop_repeated_lines(docs: DataFrame, distance: int = 20, percent: int = 80) -> DataFrame:
    """Documents without lines that occur earlier in the corpus (by ``doc_id``, then line).

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. Lines end at a line feed. Two lines are the same if their
    normalised forms are equal, or if they share a block, their SimHashes
    differ in ``distance`` bits at most, half their words or more agree in
    order and their edit similarity is ``percent`` % or more. Lines
    without letters and digits always stay. Returns ``doc_id``, ``text``
    (null stays null), ``n_lines`` and ``n_removed``.
    """
    docs = docs.select("doc_id", "text")
    lines = written(simhashes(docs), "simhashes")
    hashed = lines.groupBy("key").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("simhash").alias("simhash"), F.first("blocks").alias("blocks"))
    hashed = written(hashed, "distinct")
    groups = similar_lines(docs, hashed, distance, percent).withColumnRenamed("node", "key")
    grouped = hashed.join(groups, "key", "left").where("copies > 1 or component is not null").select("key", "first", F.coalesce("component", "key").alias("component"))
    stays = grouped.groupBy("component").agg(F.min("first").alias("stays"))
    repeated = grouped.join(stays, "component").select("key", "stays")
    removed = lines.select("key", "doc_id", "line_no").join(repeated, "key").where(F.struct("doc_id", "line_no") != F.col("stays"))
    removed = written(removed.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed")), "removed")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    return docs.join(removed, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
