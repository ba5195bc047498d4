"""Allow and block rules for URLs, matched by host and path prefix."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import blocks_of, documents, free_name

# Rules that are matched in one pass over the URLs.
RULE_BYTES = 16 * 1024 * 1024
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Hosts and path prefixes with their verdicts, as the site's crawl policy states them.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``a.example.org`` as ``org.example.a.``: the keys of a host and its subdomains are one interval."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class _HostRules:
    """The path rules of one host, sorted, each with the nearest rule that it is nested in."""

    def __init__(self, key: str, rules: list[tuple[str, str, str]]):
        self.key, self.rules = key, rules
        self.paths = [path for path, _, _ in rules]
        self.outer: list[int] = []
        stack: list[int] = []
        for i, path in enumerate(self.paths):
            while stack and not path.startswith(self.paths[stack[-1]]):
                stack.pop()
            self.outer.append(stack[-1] if stack else -1)
            stack.append(i)

    def longest(self, path: str) -> tuple[str, str, str] | None:
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.outer[at]
        return self.rules[at] if at >= 0 else None


class _Sweep:
    """Finds the longest rule for URLs that come sorted by host key, beside the sorted rule hosts.

    The stack holds the rule hosts whose interval contains the present URL, outermost first.
    """

    def __init__(self, hosts: list[_HostRules]):
        self.hosts, self.ahead, self.stack = hosts, 0, []

    def rule(self, key: str, path: str) -> tuple[str, str] | None:
        while self.stack and not key.startswith(self.stack[-1].key):
            self.stack.pop()
        while self.ahead < len(self.hosts) and self.hosts[self.ahead].key <= key:
            if key.startswith(self.hosts[self.ahead].key):
                self.stack.append(self.hosts[self.ahead])
            self.ahead += 1
        fits = [found for host in self.stack if (found := host.longest(path))]
        return max(fits, key=lambda rule: (len(rule[1]), rule[2] == "block"))[1:] if fits else None


def _longer(before: dict | None, found: tuple[str, str] | None) -> dict | None:
    """The longer of two rules for one URL; of equal ones, the block."""
    if found is None or before and (len(before["rule"]), before["verdict"] == "block") >= (len(found[0]), found[1] == "block"):
        return before
    return {"rule": found[0], "verdict": found[1]}


def judge_urls(urls: DataFrame, rules: DataFrame, host: str = "host", path: str = "path", default: str = "allow") -> DataFrame:
    """``urls`` with the rule that decides on each and its verdict, in columns ``rule`` and ``verdict``.

    ``rules`` holds ``(host, path, verdict)``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest rule (host and path together) wins; of
    equal ones, a block wins. Without a rule ``rule`` is null and the verdict ``default``.

    Each partition is sorted by reversed host and merged with the sorted rules in one sweep.
    URLs are not shuffled, so a host with very many pages is as cheap as any. Rules beyond
    ``RULE_BYTES`` are matched in further sweeps. Rules with a null are ignored, null hosts
    and paths count as empty, and columns of ``urls`` named like the new ones are replaced.
    """
    urls = urls.drop("rule", "verdict")
    key, found = free_name(urls, "host_key"), free_name(urls, "found_rule")
    out = urls.withColumn(key, host_key(F.coalesce(host, F.lit("")))).withColumn(
        found, F.lit(None).cast("struct<rule:string,verdict:string>"))
    clean = rules.select(host_key(F.col("host")).alias("key"), "host", "path", "verdict").dropna()
    for block in blocks_of(clean, F.octet_length("host") * 2 + F.octet_length("path") + 16, RULE_BYTES):
        by_host: dict[str, dict[str, tuple[str, str, str]]] = {}
        for r in sorted(block, key=lambda r: r.verdict == "block"):  # a block replaces an equal rule
            by_host.setdefault(r.key, {})[r.path] = (r.path, r.host + r.path, r.verdict)
        hosts = [_HostRules(k, [paths[p] for p in sorted(paths)]) for k, paths in sorted(by_host.items())]

        def match(batches: Iterable[pa.RecordBatch], hosts=hosts) -> Iterator[pa.RecordBatch]:
            sweep = _Sweep(hosts)
            for batch in batches:
                at = batch.schema.get_field_index(found)
                rows = zip(*(batch[c].to_pylist() for c in (key, path, found)))
                rules = [_longer(before, sweep.rule(k, p or "")) for k, p, before in rows]
                yield batch.set_column(at, batch.schema.field(at), pa.array(rules, batch.schema.field(at).type))

        out = out.sortWithinPartitions(key, path).mapInArrow(match, out.schema)
    return out.withColumns({"rule": F.col(f"{found}.rule"), "verdict": F.coalesce(f"{found}.verdict", F.lit(default))}).drop(key, found)


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page under the crawl policy."""
    pages = documents(spark, tables_dir, "pages")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return judge_urls(urls, spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string"))
