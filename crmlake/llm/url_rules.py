"""Allow and block rules for web addresses.

Rules are a host with an optional path prefix.  They are kept as one file: a
sorted array of 64-bit digests with the rule texts beside it.  Spark hands
the file to every executor, whose tasks map it into memory, look up all the
digests of a batch with one binary search, and compare the stored text of
each hit, so that two texts with one digest are never confused.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.common import lower_ascii
from crmlake.session import run_dir


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


class DigestIndex:
    """Rules by digest, read from the bytes that :meth:`pack` makes.

    Layout, all little-endian: rule count, count of path lengths, most host
    labels (int64 each); the path lengths (int64); sorted digests (uint64);
    text ends (int64); verdicts (int64, 1 for block); the texts.
    """

    def __init__(self, data: np.ndarray) -> None:
        count, paths, self.labels = (int(x) for x in data[:24].view("<i8"))
        at = 24
        parts = []
        for size, kind in ((paths, "<i8"), (count, "<u8"), (count, "<i8"), (count, "<i8")):
            parts.append(data[at : at + 8 * size].view(kind))
            at += 8 * size
        self.path_lengths, self.digests, self.ends, self.blocks = parts
        self.texts = data[at:]

    @staticmethod
    def pack(rules: Iterable[UrlRule]) -> bytes:
        """The index of ``rules``; of rules with one text, a block wins."""
        verdicts: dict[str, int] = {}
        for rule in rules:
            text = rule.host + rule.path
            verdicts[text] = max(verdicts.get(text, 0), int(rule.verdict == "block"))
        lengths = sorted({len(text) - len(text.partition("/")[0]) for text in verdicts})
        labels = max((text.partition("/")[0].count(".") + 1 for text in verdicts), default=0)
        order = sorted((xxhash.xxh64_intdigest(text), text) for text in verdicts)
        encoded = [text.encode() for _, text in order]
        return b"".join([
            np.array([len(order), len(lengths), labels, *lengths], "<i8").tobytes(),
            np.array([digest for digest, _ in order], "<u8").tobytes(),
            np.cumsum([len(text) for text in encoded], dtype="<i8").tobytes(),
            np.array([verdicts[text] for _, text in order], "<i8").tobytes(),
            *encoded,
        ])

    def text(self, row: int) -> bytes:
        return self.texts[self.ends[row - 1] if row else 0 : self.ends[row]].tobytes()

    def candidates(self, host: str, path: str) -> list[str]:
        """Texts of all rules that could fit, longest first; of equal lengths, the longer host first."""
        names = host.split(".")[-self.labels :] if self.labels else []
        hosts = [".".join(names[k:]) for k in range(len(names))]
        found = [(name, path[:size]) for name in hosts for size in self.path_lengths.tolist() if size <= len(path)]
        return [name + start for name, start in sorted(found, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]

    def match(self, addresses: Iterable[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """The (rule text, verdict) of the longest rule that fits each (host, path), or None."""
        tried = [self.candidates(host, path) for host, path in addresses]
        texts = [text for each in tried for text in each]
        digests = np.fromiter((xxhash.xxh64_intdigest(text) for text in texts), np.uint64, len(texts))
        rows = np.searchsorted(self.digests, digests)
        found = iter(zip(rows.tolist(), (self.digests[np.minimum(rows, len(self.digests) - 1)] == digests).tolist() if len(self.digests) else [False] * len(texts), digests.tolist(), strict=True))
        out: list[tuple[str, str] | None] = []
        for each in tried:
            best = None
            for text, (row, hit, digest) in zip(each, [next(found) for _ in each], strict=True):
                while best is None and hit and row < len(self.digests) and int(self.digests[row]) == digest:
                    if self.text(row) == text.encode():
                        best = (text, "block" if self.blocks[row] else "allow")
                    row += 1
            out.append(best)
        return out


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    A rule fits its own host and all subdomains where the address's path
    starts with the rule's; the longest rule text wins.  Where none fits,
    ``rule`` is null and ``verdict`` is ``default``.  A null or malformed
    address has an empty host and path and fits no rule.  Columns of
    ``pages`` named like a result column are replaced.  The rule list is read
    on the driver and must fit in its memory.
    """
    name = _distribute(pages.sparkSession, DigestIndex.pack(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = _mapped(name).match(zip(hosts, paths, strict=True))
        return pd.DataFrame([x or (None, default) for x in found], columns=["rule", "verdict"], dtype=object)

    address = F.col(f"`{url}`")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    parts = pages.select(*kept, url_host(address).alias("host"), url_path(address).alias("path"))
    return parts.withColumn("judged_", judged("host", "path")).select("*", "judged_.rule", "judged_.verdict").drop("judged_")


def _distribute(spark: SparkSession, data: bytes) -> str:
    """Store the index in the shared folder and have Spark copy it to each executor; returns the copy's name."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = f"{run_dir(spark, 'url_rules')}/{name}"
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    stream = files.create(target)
    stream.write(bytearray(data))
    stream.close()
    context.addFile(files.makeQualified(target).toString())
    return name


@lru_cache(maxsize=4)
def _mapped(name: str) -> DigestIndex:
    return DigestIndex(np.memmap(SparkFiles.get(name), np.uint8, "r"))
