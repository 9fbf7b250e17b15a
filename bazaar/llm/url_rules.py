"""Allow and block rules for urls, looked up in a memory-mapped array of digests.

A rule names a host and the start of a path, such as ``example.com/en/``; it
covers the host, its subdomains and every path that starts so, and the longest
rule that fits decides.  The rules are stored once as a sorted array of 64-bit
hashes with their strings beside it.  Spark hands these files to every machine;
tasks map them into memory instead of loading them, so lists far larger
than a task's memory work.  Each url yields the few strings a fitting rule could have; a
vectorised binary search finds their hashes, and the stored strings rule
out collisions.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.settings import new_work_dir

FILE_RULES = 500_000  # rules in one file, and held by the driver at a time
RULE_SCHEMA = "host string, path string, verdict string"


def host_of(url: F.Column) -> F.Column:
    """Host of a url with A-Z lower-cased; empty for NULL or without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: F.Column) -> F.Column:
    """Path of a url, up to its query or fragment; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digests(strings: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(string) for string in strings), np.uint64, len(strings))


def store_rules(rules: DataFrame) -> list[str]:
    """Write rules as files of sorted digests and hand them to all machines; returns their names.

    Of rules that repeat a host and path, a block wins.  Rules with a NULL are ignored.
    """
    spark = rules.sparkSession
    rules = (rules.select(F.lower("host").alias("host"), "path", "verdict").dropna()
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    files = max(1, -(-rules.count() // FILE_RULES))
    folder, names = new_work_dir(spark, "url_rules"), []
    for part in range(files):
        rows = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(files)) == part).collect()
        strings = [f"{row.host}{row.path}".encode() for row in rows]
        keys = digests(strings)
        order = np.argsort(keys, kind="stable")
        lengths = [len(strings[at]) for at in order]
        columns = {
            "keys": keys[order],
            "ends": np.cumsum(lengths, dtype=np.int64),
            "text": np.frombuffer(b"".join(strings[at] for at in order), np.uint8),
            "blocks": np.array([rows[at].verdict == "block" for at in order], bool),
            "sizes": np.unique([len(row.path.encode()) for row in rows]).astype(np.int64),
        }
        name = f"rules-{uuid.uuid4().hex}"
        for column, values in columns.items():
            content = io.BytesIO()
            np.save(content, values)
            share_file(spark, f"{folder}/{name}-{column}.npy", content.getvalue())
        names.append(name)
    return names


def share_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file to shared storage and let Spark copy it to every machine that runs tasks."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    stream.write(content)
    stream.close()
    spark.sparkContext.addFile(path)


class RuleFile:
    """One stored file of rules, mapped into memory."""

    def __init__(self, name: str):
        def column(of: str) -> np.ndarray:
            return np.load(SparkFiles.get(f"{name}-{of}.npy"), mmap_mode="r")

        self.keys, self.ends, self.text, self.blocks = map(column, ("keys", "ends", "text", "blocks"))
        self.sizes = column("sizes").tolist()

    def find(self, strings: list[bytes], keys: np.ndarray) -> np.ndarray:
        """Position of each string's rule, or -1."""
        found = np.full(len(strings), -1, np.int64)
        at = np.searchsorted(self.keys, keys)
        open_ = np.flatnonzero(at < len(self.keys))
        while len(open_):  # equal digests stand side by side
            open_ = open_[self.keys[at[open_]] == keys[open_]]
            for row in open_:
                end = int(self.ends[at[row]])
                start = int(self.ends[at[row] - 1]) if at[row] else 0
                if self.text[start:end].tobytes() == strings[row]:
                    found[row] = at[row]
            open_ = open_[found[open_] < 0]
            at[open_] += 1
            open_ = open_[at[open_] < len(self.keys)]
        return found


@lru_cache(maxsize=8)
def open_rules(name: str) -> RuleFile:
    return RuleFile(name)


def candidates(host: str, path: str, sizes: list[int]) -> list[tuple[bytes, int]]:
    """Strings of all rules that could cover a url, each with its host's length."""
    labels, start = host.encode(), path.encode()
    hosts = [labels] + [labels[at + 1:] for at, byte in enumerate(labels) if byte == ord(".")]
    return [(suffix + start[:size], len(suffix)) for suffix in hosts if suffix for size in sizes if size <= len(start)]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has columns ``host, path, verdict`` (``allow`` or ``block``).
    ``rule`` is the longest fitting rule as ``host`` and ``path`` joined; where
    none fits, also for a NULL url, it is NULL and ``verdict`` is ``default``.
    Columns of these names in ``pages`` are replaced.
    """
    names = store_rules(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            best = [(0, 0, None, default)] * len(hosts)
            for name in names:
                stored = open_rules(name)
                tried = [(row, *one) for row, (host, path) in enumerate(zip(hosts, paths))
                         for one in candidates(host, path, stored.sizes)]
                strings = [string for _, string, _ in tried]
                found = stored.find(strings, digests(strings))
                for at in np.flatnonzero(found >= 0):
                    row, string, host_length = tried[at]
                    verdict = "block" if stored.blocks[found[at]] else "allow"
                    best[row] = max(best[row], (len(string), host_length, string.decode(), verdict),
                                    key=lambda one: one[:2])
            yield pd.DataFrame([one[2:] for one in best], columns=["rule", "verdict"])

    added = ("host", "path", "rule", "verdict")
    judged = (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
              .withColumn("_judged", judge("host", "path")))
    return judged.select(*[c for c in pages.columns if c not in added], "host", "path", "_judged.*")
