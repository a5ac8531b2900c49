"""Finding benchmark passages in documents by spaced-seed hashing.

A mask selects some of the words in a short window and ignores the others,
so its hash survives a changed word at an ignored place. The hashes of all
windows of the documents are joined with those of the benchmark. Each hit
fixes how the two texts line up; there, whole passages are compared word by
word, with a few substitutions allowed.

The benchmark is sent whole to every executor, since it does not grow with the
documents. Each document is thus searched where it is read, and only the words
beside a benchmark item are shuffled, never whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whatever two words of 13, or one of 8 to 12, are changed, one of these masks ignores them somewhere.
MASKS = ("11111010", "11001111", "10110111", "01111101")


def normal_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per window and mask: ``key``, ``words``, ``at`` (index of the window's first word) and ``seed``."""
    # the outer form keeps the optimizer from splitting each text again to test for empty arrays
    at = texts.select(key, "words", F.posexplode_outer("words").alias("at", "word")).where(F.col("at") + min(map(len, masks)) <= F.size("words"))
    hashes = [
        F.when(F.col("at") + len(mask) <= F.size("words"), F.xxhash64(F.lit(mask), *[F.get("words", F.col("at") + i) for i, c in enumerate(mask) if c == "1"]))
        for mask in masks
    ]
    return at.select(key, "words", "at", F.stack(F.lit(len(masks)), *hashes).alias("seed")).where("seed is not null")


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, changed: int = 2, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Documents that repeat ``window`` consecutive words of a benchmark item, up to ``changed`` substituted.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are compared without case and
    punctuation. An item of fewer words must occur whole, with as many
    substitutions in proportion; one shorter than a mask must occur unchanged.
    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``first_word`` (index of the passage in the document's words) and
    ``same_words`` (equal words in the best window). Null and empty texts
    match nothing; repeated items are reported under each of their ids.
    """
    docs = docs.where("doc_id is not null").select("doc_id", normal_words(F.col("text")).alias("words"))
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("item_words"))
    longest = max(map(len, masks))
    lengths = sorted(r[0] for r in items.select(F.size("item_words").alias("n")).where(F.col("n").between(1, longest - 1)).distinct().collect())
    item_seeds = _seeds(items.select("item_id", F.col("item_words").alias("words")), "item_id", masks)
    for n in lengths:  # of each short item one seed, of all its words
        short = items.where(F.size("item_words") == n).select("item_id", F.col("item_words").alias("words"))
        item_seeds = item_seeds.union(_seeds(short, "item_id", ("1" * n,)))
    item_seeds = item_seeds.select("item_id", F.size("words").alias("length"), F.col("at").alias("item_at"), "seed")
    hits = _seeds(docs, "doc_id", (*masks, *("1" * n for n in lengths))).join(F.broadcast(item_seeds), "seed")
    shift, none = F.col("at") - F.col("item_at"), F.lit(0)
    beside = F.slice("words", F.greatest(shift, none) + 1, F.col("length") + F.least(shift, none))
    pairs = hits.select("doc_id", "item_id", shift.alias("shift"), beside.alias("beside")).distinct().join(items, "item_id")
    # where the item begins before the document, its first words have none beside them
    same = F.transform("item_words", lambda w, i: F.when(F.get("beside", i + F.least("shift", none)).eqNullSafe(w), 1).otherwise(0))
    span = F.least(F.lit(window), F.size("item_words"))
    best = F.transform(F.sequence(F.lit(0), F.size("same") - span), lambda i: F.struct(F.aggregate(F.slice("same", i + 1, span), F.lit(0), lambda a, b: a + b).alias("same_words"), (-i).alias("back")))
    return (
        pairs.withColumn("same", same)
        .select("doc_id", "item_id", "shift", span.alias("span"), F.array_max(best).alias("best"))
        .where(F.col("best.same_words") >= F.col("span") - F.floor(F.col("span") * changed / window))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("best.same_words").alias("same_words"), (F.col("shift") - F.col("best.back")).alias("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.first_word", "best.same_words")
    )
