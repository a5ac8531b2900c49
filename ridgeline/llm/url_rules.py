"""Filtering URLs by host and path rules, looked up in a sorted array of digests.

The 64-bit digests of all rules lie sorted in one file, beside the rules'
full strings. Tasks map the file into memory, so rule lists of many millions
of entries are shared by the processes of a machine and only the pages in
use are read. Every host suffix and path prefix of a URL that could be a
rule is searched by bisection, for many URLs at once, and a digest found is
confirmed against the stored string.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import fresh_dir


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; '' if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def publish_rules(spark: SparkSession, rules: list[Rule]) -> str:
    """Write the digest array and send it to all executors; returns its name there.

    Layout: number of rules, digests in ascending order, offsets of the
    strings, then the strings (``host`` + ``path`` + tab + ``verdict``).
    """
    keyed = sorted((xxhash.xxh64_intdigest((r.host + r.path).encode()), f"{r.host}{r.path}\t{r.verdict}".encode()) for r in rules)
    ends = np.cumsum([0, *(len(s) for _, s in keyed)]).astype(np.uint64)
    content = b"".join([np.array([len(keyed), *(h for h, _ in keyed)], np.uint64).tobytes(), ends.tobytes(), *(s for _, s in keyed)])
    name = f"url-rules-{uuid.uuid4().hex}"
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{fresh_dir(spark, 'url-rules')}/{name}")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(path)
    out.write(bytearray(content))
    out.close()
    store.deleteOnExit(path.getParent())
    spark.sparkContext.addFile(store.makeQualified(path).toString())
    return name


class DigestArray:
    """The published rules, mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n = int(raw[:8].view(np.uint64)[0])
        self.digests = raw[8 : 8 + 8 * n].view(np.uint64)
        self.ends = raw[8 + 8 * n : 16 + 16 * n].view(np.uint64)
        self.strings = raw[16 + 16 * n :]

    def find(self, keys: list[bytes]) -> list[str | None]:
        """The verdict stored for each key, or None."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        out: list[str | None] = [None] * len(keys)
        low, high = np.searchsorted(self.digests, wanted, "left"), np.searchsorted(self.digests, wanted, "right")
        for i in np.flatnonzero(low < high):
            for at in range(low[i], high[i]):  # different strings may share a digest
                rule, verdict = bytes(self.strings[int(self.ends[at]) : int(self.ends[at + 1])]).rsplit(b"\t", 1)
                if rule == keys[i]:
                    out[i] = verdict.decode()
        return out


def _judge(name: str, path_lengths: list[int], default: str):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = DigestArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            keys, owner = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                labels = host.split(".")
                path = path.encode()
                for k in range(len(labels)):
                    suffix = ".".join(labels[k:]).encode()
                    tried = [suffix + path[:n] for n in path_lengths if n <= len(path)]
                    keys += tried
                    owner += [i] * len(tried)
            fits: list[tuple[int, str | None, str]] = [(0, None, default)] * len(hosts)
            for i, key, verdict in zip(owner, keys, rules.find(keys)):
                if verdict and len(key) > fits[i][0]:
                    fits[i] = (len(key), key.decode(), verdict)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f[1] for f in fits], pa.string()), pa.array([f[2] for f in fits], pa.string())], [*batch.schema.names, "rule", "verdict"])

    return judge


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """The verdict on every page's URL.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest
    rule that fits, or null) and ``verdict`` (the rule's, else ``default``).
    A null URL, or one without ``://``, has an empty host and path and fits
    no rule; without rules every URL gets ``default``.
    """
    name = publish_rules(pages.sparkSession, rules)
    lengths = sorted({len(r.path.encode()) for r in rules})
    split = pages.select(F.col("page_id").cast("long"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return split.mapInArrow(_judge(name, lengths, default), "page_id long, host string, path string, rule string, verdict string")
