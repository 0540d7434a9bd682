"""URL filtering against a memory-mapped array of rule digests.

A rule is a host and the start of a path (``example.net`` + ``/en/``) with a
verdict. The rules are laid out as one file: 64-bit xxHash keys in ascending
order, the matching strings behind them. Executors fetch the file once each and
map it into memory, so the Python workers of a machine share one copy and only
the probed pages are read. A URL's candidates (host suffixes joined with path
starts, of lengths that some rule has) are hashed and looked up together with a
binary search; the stored string then confirms each hit, so a hash collision
never decides a verdict.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.files import arrow_uri
from paystrata.session import fresh_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE = np.dtype([("at", "<u8"), ("host_bytes", "<u4"), ("path_bytes", "<u4"), ("block", "<u4")])


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text between the host and the first ``?`` or ``#``; empty for a null or relative URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_rules(rules: Iterable[tuple[str, str, str]], path: str, max_rules: int = 50_000_000) -> None:
    """Write (host, path start, 'allow' or 'block') rules as one digest file.

    The list is held in the calling process while it is sorted; more than
    ``max_rules`` raises. A rule given twice keeps its last verdict.
    """
    held = {(host.lower().encode(), start.encode()): verdict for host, start, verdict in rules}
    if len(held) > max_rules:
        raise ValueError(f"{len(held)} rules; split the list into files of at most {max_rules}")
    if bad := set(held.values()) - {"allow", "block"}:
        raise ValueError(f"verdicts must be allow or block, not {bad}")
    pairs = list(held)
    keys = np.array([xxhash.xxh64_intdigest(host + start) for host, start in pairs], "<u8")
    order = np.argsort(keys, kind="stable")
    table, at = np.zeros(len(pairs), RULE), 0
    for row, k in enumerate(order):
        host, start = pairs[k]
        table[row] = (at, len(host), len(start), held[pairs[k]] == "block")
        at += len(host) + len(start)
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0])
    with store.open_output_stream(name) as out:
        out.write(np.array([len(pairs)], "<u8").tobytes())
        out.write(keys[order].tobytes())
        out.write(table.tobytes())
        out.write(b"".join(pairs[k][0] + pairs[k][1] for k in order))


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view("<u8")[0])
        self.keys = data[8 : 8 + 8 * n].view("<u8")
        end = 8 + 8 * n + RULE.itemsize * n
        self.table = data[8 + 8 * n : end].view(RULE)
        self.strings = data[end:]
        self.host_bytes = set(np.unique(self.table["host_bytes"]).tolist())
        self.path_bytes = np.unique(self.table["path_bytes"]).tolist()

    def candidates(self, host: bytes, path: bytes) -> Iterator[tuple[bytes, bytes]]:
        """Every host suffix with every path start, of lengths that occur in the rules; longest host first."""
        start = 0
        while True:
            if len(host) - start in self.host_bytes:
                for n in self.path_bytes:
                    if n <= len(path):
                        yield host[start:], path[:n]
            dot = host.find(b".", start)
            if dot < 0:
                return
            start = dot + 1

    def longest(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, str]]:
        """The longest fitting rule of each URL and its verdict; (None, 'allow') where none fits."""
        found: list[tuple[str | None, str]] = []
        owner, tried = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            found.append((None, "allow"))
            for pair in self.candidates(host.encode(), path.encode()):
                owner.append(i)
                tried.append(pair)
        keys = np.array([xxhash.xxh64_intdigest(host + start) for host, start in tried], "<u8")
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        best = [-1] * len(found)
        for k in np.flatnonzero(first < last):
            host, start = tried[k]
            for row in range(first[k], last[k]):
                at, host_bytes, path_bytes, block = self.table[row].tolist()
                rule = self.strings[at : at + host_bytes + path_bytes].tobytes()
                if rule == host + start and host_bytes == len(host) and len(rule) > best[owner[k]]:
                    best[owner[k]] = len(rule)
                    found[owner[k]] = (rule.decode(), "block" if block else "allow")
        return found


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write a rule file in the shared folder and have every executor fetch it; returns its name."""
    name = f"rules-{uuid.uuid4().hex}.bin"
    path = f"{fresh_folder(spark, 'url-rules')}/{name}"
    write_rules(rules, arrow_uri(spark, path))
    spark.sparkContext.addFile(path)
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's
    path; the longest fitting rule decides (of two equally long ones, that with
    the longer host), and a URL without one is allowed. Null or relative URLs
    have an empty host and path. Input columns named like the four new ones are
    replaced; repeated rows are judged alike and an empty table stays empty.
    """
    name = share_rules(pages.sparkSession, rules)
    opened: dict[str, RuleFile] = {}

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if name not in opened:
            opened[name] = RuleFile(SparkFiles.get(name))
        return pd.DataFrame(opened[name].longest(hosts, paths), columns=["rule", "verdict"])

    url = F.col(url_col)
    parts = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    found = parts.withColumn("rule", judged("host", "path"))
    return found.withColumns({"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")})
