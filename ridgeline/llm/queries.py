"""The operators applied to a folder of corpus tables.

Every function takes the session and the folder, and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import decontaminate, exact_dedup, fingerprints, html_text, language, licences, line_dedup, mixing, near_dedup, personal_data, url_rules, whitening
from ridgeline.llm.store import table

URL_RULES = [
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
]


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with identical texts; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat benchmark passages, and where."""
    return decontaminate.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, root, "pages"))


def stated_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents state."""
    return licences.scan_licences(table(spark, root, "documents"), licences.known_licences(spark))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document so that sources meet their target weights."""
    return mixing.mix_sources(table(spark, root, "documents"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the places, all spans, and the text without them."""
    docs = table(spark, root, "documents")
    return personal_data.digest_columns(personal_data.without_personal_data(docs, personal_data.find_personal_data(docs)))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose word shingles are at least 85 % similar."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), width=5, percent=85)


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    docs = table(spark, root, "documents")
    learned = language.prototypes(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs, learned)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each web page may be used, by host and path rules."""
    return url_rules.judge_urls(table(spark, root, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight leading components, with unit variance on each."""
    found = whitening.whiten(table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return fingerprints.similar_fingerprints(table(spark, root, "documents"))
