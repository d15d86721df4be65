"""Allow or block web addresses by rules on hosts and paths, as a sort-merge range join.

The labels of a host are written in reverse, each ended by a dot: ``www.example.org`` is
``org.example.www.``.  A host and all its subdomains then begin alike, so a rule covers one
interval of the sorted addresses, and two such intervals are nested or apart.  Addresses
are dealt to parts by ranges of this order.  Each part also gets the rules whose
interval reaches into it, and sweeps over both once with a stack of the rules that cover
the current host.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED = 50        # sampled addresses for each part, from which the ranges are taken
_AFTER_DOT = "/"    # the character that follows the dot


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, A to Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class PathRules:
    """The rules of one host, by path; the longest that begins a path is found by bisection."""

    def __init__(self, host: str):
        self.host, self.paths, self.verdicts, self.around = host, [], [], []

    def add(self, path: str, verdict: str) -> None:
        """Rules come in order of their paths; of equal ones the first counts."""
        if self.paths and self.paths[-1] == path:
            return
        outer = len(self.paths) - 1
        while outer >= 0 and not path.startswith(self.paths[outer]):
            outer = self.around[outer]
        self.paths.append(path)
        self.verdicts.append(verdict)
        self.around.append(outer)

    def find(self, path: str) -> int:
        """Place of the longest rule that begins ``path``, or -1."""
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.around[at]
        return at


def _sweep(batches):
    """Judge the addresses of whole parts; rows come by part and host, rules before addresses."""
    part, stack = None, []
    for batch in batches:
        rules, verdicts = [], []
        for now, key, path, is_url, verdict in zip(*(batch[c].to_pylist() for c in ("part", "key", "path", "is_url", "verdict"))):
            if now != part:
                part, stack = now, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, PathRules(".".join(key[:-1].split(".")[::-1]))))
                stack[-1][1].add(path, verdict)
                continue
            best = None
            for _, held in reversed(stack):
                at = held.find(path)
                if at >= 0 and (best is None or len(held.host) + len(held.paths[at]) > len(best[0])):
                    best = held.host + held.paths[at], held.verdicts[at]
            rules.append(best and best[0])
            verdicts.append(best and best[1])
        urls = batch.filter(batch["is_url"])
        yield pa.RecordBatch.from_arrays([urls["page_id"], urls["host"], urls["path"], pa.array(rules, pa.string()),
                                          pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])


def _part_ranges(urls: DataFrame, parts: int) -> list[tuple[str, str, int]]:
    """The least (key, path, draw) of each part but the first, from a sample whose size depends on ``parts`` alone."""
    sample = urls.select("key", "path", "draw").orderBy("draw").limit(SAMPLED * parts).collect()
    places = sorted(map(tuple, sample))
    return [places[i * len(places) // parts] for i in range(1, parts)] if places else []


def _rule_parts(cuts: list[tuple[str, str, int]], key: str, path: str) -> list[int]:
    """The parts that hold addresses which the rule may cover."""
    first = bisect_left(cuts, (key,))
    last = bisect_left(cuts, (key[:-1] + _AFTER_DOT,))
    found = []
    for part in range(first, last + 1):
        # a part within one host needs only the rules whose paths reach into it
        low, high = cuts[part - 1] if part else None, cuts[part] if part < len(cuts) else None
        if low and high and low[0] == high[0] and (high[1] < path or low[1] > path and not low[1].startswith(path)):
            continue
        found.append(part)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    Needs ``page_id`` and ``url`` of pages, and ``host``, ``path`` and ``verdict`` of rules;
    other columns are ignored.  A rule fits its host and all subdomains, where the address's
    path begins with the rule's.  The longest rule wins, of equally long ones that of the
    longer host, and of equal ones the verdict that comes last in the alphabet
    (``block``).  Where none fits, ``rule`` is null and the verdict is ``default``.  A null
    address, or one without ``://``, has an empty host and path.  Rules with a null column
    are ignored; repeated rows each give a row, and an empty table gives none.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), reversed_host(host).alias("key"),
                        F.xxhash64("page_id", "url").alias("draw"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _part_ranges(urls, parts)

    def deal_urls(batches):
        for batch in batches:
            places = zip(*(batch[c].to_pylist() for c in ("key", "path", "draw")))
            yield batch.append_column("part", pa.array([bisect_right(cuts, p) for p in places], pa.int32()))

    def deal_rules(batches):
        for batch in batches:
            found = [_rule_parts(cuts, k, p) for k, p in zip(batch["key"].to_pylist(), batch["path"].to_pylist())]
            rows = pa.array([i for i, f in enumerate(found) for _ in f], pa.int64())
            yield batch.take(rows).append_column("part", pa.array([p for f in found for p in f], pa.int32()))

    kind = pages.schema["page_id"].dataType.simpleString()
    dealt = urls.mapInArrow(deal_urls, f"page_id {kind}, host string, path string, key string, draw long, part int").select(
        "part", "key", "path", F.lit(True).alias("is_url"), F.lit(None).cast("string").alias("verdict"), "page_id", "host")
    known = rules.select(F.lower("host").alias("host"), "path", "verdict").dropna().select(
        reversed_host(F.col("host")).alias("key"), "path", "verdict")
    known = known.mapInArrow(deal_rules, "key string, path string, verdict string, part int").select(
        "part", "key", "path", F.lit(False).alias("is_url"), "verdict", F.lit(None).cast(kind).alias("page_id"),
        F.lit(None).cast("string").alias("host"))
    swept = dealt.union(known).repartition(parts, "part").sortWithinPartitions("part", "key", "is_url", "path", F.desc("verdict"))
    return swept.mapInArrow(_sweep, f"page_id {kind}, host string, path string, rule string, verdict string").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))
