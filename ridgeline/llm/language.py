"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram binds its three
letter vectors, permuted by place, into one vector by multiplication. A
text's vector bundles (adds) the vectors of its trigrams, a language's
prototype those of its sample texts, and a text belongs to the language
whose prototype has the greatest cosine with it.

Bundling is linear: a text's product with a prototype is the sum of its
trigrams' products. These are computed once per trigram and kept, so long
texts need no long vectors. Random vectors are nearly orthogonal, which
gives the length of a text's vector from its trigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 4_096
ROWS_AT_ONCE = 1_024
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code points that are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(code)).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def trigram_vectors(grams: np.ndarray) -> np.ndarray:
    """The vector of each trigram, given as three code points of 21 bits."""
    out = np.empty((len(grams), DIMENSIONS), np.int8)
    for row, gram in zip(out, grams.tolist()):
        a, b, c = gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF
        np.multiply(np.roll(_letter_vector(a), 2), np.roll(_letter_vector(b), 1), out=row)
        row *= _letter_vector(c)
    return out


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams of the lower-cased text and their counts; runs of other characters than letters are one gap."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(letter, codes, 0)
    keep = np.ones(len(codes), bool)
    keep[1:] = letter[1:] | letter[:-1]
    codes = np.concatenate(([0], codes[keep], [0]))
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def _bundle(texts: pa.Table) -> pa.Table:
    """The sum of the texts' vectors, each scaled to the same length."""
    counted = [(g, c / np.sqrt(c @ c)) for g, c in map(trigrams, texts.column("text").to_pylist()) if len(g)]
    total = np.zeros(DIMENSIONS)
    if counted:
        grams, at = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
        weights = np.bincount(at, np.concatenate([c for _, c in counted])).astype(np.float32)
        for i in range(0, len(grams), 4_096):
            total += weights[i : i + 4_096] @ trigram_vectors(grams[i : i + 4_096]).astype(np.float32)
    return pa.table({"lang": texts.column("lang").slice(0, 1), "prototype": pa.array([total], pa.list_(pa.float64()))})


def prototypes(labelled: DataFrame, sample: int = 300) -> DataFrame:
    """A prototype per language: ``lang``, ``prototype``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or
    language are left out. At most ``sample`` documents of a language, in
    pseudo-random order, are bundled.
    """
    rows = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
    chosen = rows.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= sample).select("doc_id")
    return rows.select("doc_id", "text", "lang").join(chosen, "doc_id", "left_semi").select("text", "lang").groupBy("lang").applyInArrow(_bundle, "lang string, prototype array<double>")


class _Scores:
    """Products of trigrams with all prototypes, computed when a trigram is first seen."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known, self.rows = np.empty(0, np.int64), np.empty((0, len(model)), np.float32)

    def of(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, grams)
        at[at == len(self.known)] = 0
        new = grams[self.known[at] != grams] if len(self.known) else grams
        if len(new):
            if len(self.known) > 500_000:
                self.known, self.rows, new = self.known[:0], self.rows[:0], grams
            made = np.concatenate([trigram_vectors(new[i : i + 4_096]).astype(np.float32) @ self.model.T for i in range(0, len(new), 4_096)])
            known = np.concatenate((self.known, new))
            order = np.argsort(known)
            self.known, self.rows = known[order], np.concatenate((self.rows, made))[order]
            at = np.searchsorted(self.known, grams)
        return self.rows[at]


@lru_cache(maxsize=2)
def _scores(model: bytes) -> _Scores:
    return _Scores(np.frombuffer(model, np.float32).reshape(-1, DIMENSIONS))


def _classify(languages: list[str], model: bytes):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                counted = [trigrams(text) for text in batch.column(1).to_pylist()]
                found = np.unique(np.concatenate([g for g, _ in counted])) if counted else []
                products = _scores(model).of(found) if languages and len(found) else None
                names, scores = [], []
                for grams, counts in counted:
                    if len(grams) and languages:
                        cosine = counts @ products[np.searchsorted(found, grams)] / np.sqrt(DIMENSIONS * (counts.astype(float) @ counts))
                        names.append(languages[int(cosine.argmax())])
                        scores.append(float(min(1, max(0, cosine.max()))))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return classify


def identify(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """The language of every document: ``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    ``docs`` has ``doc_id`` and ``text``; nothing else is looked at.
    ``learned`` comes from ``prototypes``; it has one row per language and
    is the only thing sent to the tasks. Texts that are null or have no
    letters get ``und`` and score 0, as do all texts if nothing was learned.
    """
    rows = sorted(learned.collect())
    model = np.array([np.array(r.prototype) / max(1e-9, np.linalg.norm(r.prototype)) for r in rows], np.float32)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_classify([r.lang for r in rows], model.tobytes()), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no prototype learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
