"""From raw documents to a training mix, one written table after another.

Each stage takes the session, the documents its predecessor kept and the
folder of the other tables, and returns a DataFrame. All but the last return
the columns of ``documents``, whatever further ones there are; the last adds
how often each document is taken. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import decontaminate, exact_dedup, language, mixing, near_dedup
from ridgeline.llm.store import table, written


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without text or letters, and labels the others that have no ``lang`` with the one identified.

    Languages are learned from the labels there are. Without any, nothing is
    identified: documents stay, and their ``lang`` stays null.
    """
    found = language.identify(docs, language.prototypes(docs))
    found = found.select("doc_id", F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred")).alias("_identified"))
    lang = F.coalesce("lang", "_identified").alias("lang")
    return docs.where(F.col("text").rlike(r"\p{L}")).join(found, "doc_id").select([lang if c == "lang" else c for c in docs.columns])


def one_of_each_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each text; null and empty texts count as one text."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates; texts without words are in no group and stay."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that repeat a benchmark passage; texts without words repeat none and stay."""
    leaks = decontaminate.contaminated(docs, table(spark, root, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps what the target mix takes, with ``copies`` telling how often; an earlier column of that name is replaced.

    A null source is a source of its own. Documents without words cost nothing and are taken once.
    """
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    docs = docs.drop("copies")
    return docs.join(taken, "doc_id").select(*docs.columns, "copies")


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written and read again by the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
