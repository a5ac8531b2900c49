"""Personal data in texts: identifiers, and the terms that give them away.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
their form. Other terms can reveal whose they are: a name that mostly occurs
in documents with one address discloses it, wherever in them it stands. How
strongly is measured over the whole corpus, as the information a term carries
about an identifier: a term is disclosing if several documents have both, and
most documents that have the term have the identifier. Such terms are
reported like the identifiers, and ``sanitise`` replaces both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.store import written

# An e-mail address is one or more of the first before an @ and the second after it.
MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
# A match never starts inside a number: what fits there also fits from the number's start, which comes first.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
KINDS = ("email", "ip", "card", "phone")

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_FOUND = f"doc_id long, spans {_SPANS}, identifiers array<string>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, found from its @ outwards, so that no stretch is read twice."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier, by kind and place; positions are code points."""
    out = [("email", start, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            out.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", m.start(), m.end()))
    return out


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or "" for text in batch.column(1).to_pylist()]
        spans = [identifiers(text) for text in texts]
        found = [sorted({text[start:end].lower() for _, start, end in of}) for text, of in zip(texts, spans)]
        yield pa.RecordBatch.from_arrays([batch.column(0), _structs(spans, _SPAN_TYPE), pa.array(found, pa.list_(pa.string()))], ["doc_id", "spans", "identifiers"])


def other_terms(text: str, spans: list[tuple[int, int]]) -> set[str]:
    """The lower-cased terms of a text that are not part of an identifier; ``spans`` are the identifiers' (start, end)."""
    out, done = set(), 0
    for start, end in [*sorted(spans), (len(text), len(text))]:
        if start > done:
            out.update(m[0].lower() for m in TERM.finditer(text, done, start))
        done = max(done, end)
    return out


def _terms_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        terms = [sorted(other_terms(text, [(s["start"], s["end"]) for s in spans])) for text, spans in rows]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.string()))], ["identifiers", "terms"])


def _structs(rows: list[list[tuple]], kind: pa.DataType) -> pa.Array:
    names = [f.name for f in kind.value_type]
    return pa.array([[dict(zip(names, r)) for r in row] for row in rows], kind)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            wanted = set(terms)
            spans.append([("term", m.start(), m.end()) for m in TERM.finditer(text) if m[0].lower() in wanted])
        yield pa.RecordBatch.from_arrays([batch.column(0), _structs(spans, _SPAN_TYPE)], ["doc_id", "terms"])


def disclosing_terms(docs: DataFrame, found: DataFrame, documents: int, share: float) -> DataFrame:
    """Terms that reveal an identifier: ``term``, ``identifier`` and ``bits``, the information gained.

    ``docs`` has ``doc_id``, ``text`` and ``content`` (equal for equal texts),
    ``found`` has ``doc_id``, ``spans`` and ``identifiers``. The two must
    occur together in ``documents`` texts at least, and in ``share`` of those
    that have the term. Texts are counted once however often copied.
    Identifiers in fewer texts cannot qualify, so terms are counted only for
    the others.
    """
    hashes = docs.select("doc_id", "content")
    firsts = hashes.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copies = written(hashes.join(firsts, "content").where("doc_id > first").select("doc_id"), "copies")
    found = found.join(copies, "doc_id", "left_anti")
    carried = found.select("doc_id", F.explode("identifiers").alias("identifier"))
    spread = carried.groupBy("identifier").agg(F.count("*").alias("carrying")).where(F.col("carrying") >= documents)
    spread = written(spread, "carrying")
    wanted = carried.join(spread, "identifier", "left_semi").groupBy("doc_id").agg(F.collect_list("identifier").alias("wanted"))
    wanted = written(wanted.join(found.select("doc_id", "spans"), "doc_id"), "wanted")
    beside = docs.join(wanted, "doc_id").select("wanted", "text", "spans").mapInArrow(_terms_beside, "identifiers array<string>, terms array<string>")
    pairs = beside.select("terms", F.explode("identifiers").alias("identifier")).select("identifier", F.explode("terms").alias("term"))
    together = written(pairs.groupBy("identifier", "term").agg(F.count("*").alias("both")).where(F.col("both") >= documents), "together")
    words = docs.join(copies, "doc_id", "left_anti").select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    having = words.groupBy("term").agg(F.count("*").alias("having"))
    total = docs.select(F.count("*").alias("all"))
    told = together.join(having, "term").join(spread, "identifier").where(F.col("both") >= share * F.col("having"))
    return told.join(F.broadcast(total)).select("term", "identifier", F.log2(F.col("both") / F.col("having") * F.col("all") / F.col("carrying")).alias("bits"))


def find_personal_data(docs: DataFrame, documents: int = 3, share: float = 0.5, bits: float = 3.0) -> DataFrame:
    """Personal data in every document: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``).

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. Kinds are ``email``, ``ip``, ``card``, ``phone`` and
    ``term``; positions count code points, ends are exclusive. Null and
    empty texts have no spans. Terms are flagged from ``bits`` of
    information on, see ``disclosing_terms``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = written(docs.mapInArrow(_find, _FOUND), "identifiers")
    texts = docs.withColumn("content", F.xxhash64("text"))
    flagged = written(disclosing_terms(texts, found, documents, share).where(F.col("bits") >= bits).select("term").distinct(), "disclosing")
    if flagged.isEmpty():
        return found.select("doc_id", "spans")
    words = docs.select("doc_id", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
    having = words.join(flagged, "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    having = written(having, "having")  # texts are not shuffled if few have such terms
    located = docs.join(having, "doc_id").select("doc_id", "text", "terms").mapInArrow(_locate, f"doc_id long, terms {_SPANS}")
    return found.join(located, "doc_id", "left").select("doc_id", F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS))).alias("spans"))


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, spans = batch.columns
        clean = [sanitise(text, [(s["kind"], s["start"], s["end"]) for s in of]) for text, of in zip(texts.to_pylist(), spans.to_pylist())]
        yield pa.RecordBatch.from_arrays([ids, spans, pa.array(clean, pa.string())], ["doc_id", "spans", "clean_text"])


def without_personal_data(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with ``clean_text``: the whole text of each document, with each span replaced by its kind in brackets."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(found, "doc_id").select("doc_id", "text", "spans").mapInArrow(_clean, f"doc_id long, spans {_SPANS}, clean_text string")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def digest_columns(found: DataFrame) -> DataFrame:
    """Counts per kind of identifier, the SHA-256 of their places, all spans as text, and the other columns of ``found``."""
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s.kind != "term")
    others = [c for c in found.columns if c not in ("doc_id", "spans")]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"), *others)


def sanitise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span generalised to its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
