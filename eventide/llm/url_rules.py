"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A rule names a host (with its subdomains) and the start of a path.  Every URL has a few keys that
a rule could equal: each parent domain with each path length that rules use.  All keys of
the corpus are known, so membership can be made exact without a join: the first filter
holds the rules, the next the other keys that it wrongly admits, the next the rules which that one admits,
and so on until nothing is admitted wrongly.  The first filter is sized so that
about as many keys are admitted wrongly as there are rules; the cascade stays as small as the rule list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from eventide.llm.links import land

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
MAX_RULES = 20_000_000  # a cascade takes about 5 bytes for each rule on every executor


@dataclass(frozen=True)
class BloomFilter:
    bits: bytes
    hashes: int
    level: int

    def positions(self, key: bytes) -> list[int]:
        return [xxhash.xxh64_intdigest(key, self.level * 64 + i) % (len(self.bits) * 8) for i in range(self.hashes)]

    def __contains__(self, key: bytes) -> bool:
        return all(self.bits[p >> 3] >> (p & 7) & 1 for p in self.positions(key))


class FilterCascade(tuple[BloomFilter, ...]):
    """Exact membership for every key of the universe that it was built over."""

    def __contains__(self, key: bytes) -> bool:
        passed = next((i for i, level in enumerate(self) if key not in level), len(self))
        return passed % 2 == 1


def _fill(keys: DataFrame, count: int, admit: float, level: int) -> BloomFilter:
    """A filter over ``keys(key)`` that wrongly admits about the share ``admit`` of other keys."""
    size = max(8, ceil(count * log2(1 / admit) / log(2) / 8))
    empty = BloomFilter(bytes(size), max(1, round(log2(1 / admit))), level)

    @F.arrow_udf(ArrayType(LongType()))
    def positions(key: pa.Array) -> pa.Array:
        return pa.array([empty.positions(k.as_py().encode()) for k in key], pa.list_(pa.int64()))

    found = keys.select(F.explode(positions("key")).alias("at")).distinct().toArrow()["at"].to_numpy()
    bits = np.zeros(size * 8, "u1")
    bits[found] = 1
    return BloomFilter(np.packbits(bits, bitorder="little").tobytes(), empty.hashes, level)


def _admitted_by(level: BloomFilter):
    @F.arrow_udf(BooleanType())
    def admitted(key: pa.Array) -> pa.Array:
        return pa.array([k.as_py().encode() in level for k in key], pa.bool_())

    return admitted


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """A cascade that tells the keys of ``listed(key)`` from all others in ``universe(key)``.

    Null keys are left out.  ``listed`` may hold keys that are not in the universe, and at most ``MAX_RULES``.
    """
    listed = land(listed.select("key").where("key is not null").distinct(), "listed")
    others = universe.select("key").where("key is not null").distinct().join(listed, "key", "left_anti")
    inside, count = listed, listed.count()
    if count > MAX_RULES:
        raise ValueError(f"{count} rules; split the list, as a cascade holds at most {MAX_RULES}")
    levels: list[BloomFilter] = []
    if count:
        admit = min(0.5, 0.7 * count / max(1, universe.count()))
    while count:
        levels.append(level := _fill(inside, count, admit, len(levels)))

        inside, others = land(others.where(_admitted_by(level)("key")), "admitted"), inside
        count, admit = inside.count(), 0.5
    return FilterCascade(levels)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; ``''`` without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; ``''`` without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: Iterable[int]) -> Column:
    """Every rule (host and path in one string) that could fit, the longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.array(*(F.lit(n) for n in sorted(set(path_lengths))))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    by_length = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(by_length, lambda k: k["key"]))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)``: the longest rule that fits decides; if none does, ``rule`` is null and the URL
    is on no block list, so it is allowed.  Null and malformed URLs have an empty host and path
    and fit no rule.  A rule both allowed and blocked blocks.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = [r.n for r in rules.where("key is not null").select("n").distinct().collect()]
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = land(judged.select(F.explode(keys).alias("key")).distinct(), "keys")
    blocked, allowed = (build_cascade(rules.where(F.col("verdict") == v), universe) for v in (BLOCK, ALLOW))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, verdicts = [], []
            for candidates in batch.column("keys").to_pylist():
                found = ((k, k.encode() in blocked) for k in candidates if k.encode() in blocked or k.encode() in allowed)
                rule, block = next(found, (None, False))
                rules.append(rule)
                verdicts.append(BLOCK if block else ALLOW)
            columns = [*batch.columns[:3], pa.array(rules, pa.string()), pa.array(verdicts)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    result = StructType([*judged.schema, StructField("rule", StringType()), StructField("verdict", StringType())])
    return judged.withColumn("keys", keys).mapInArrow(judge, result)
