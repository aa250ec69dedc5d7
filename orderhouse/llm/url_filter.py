"""URL filter lists held as Bloom filter cascades.

A rule is a host and the start of a path, such as ``example.com/en/``.  It
fits the host and its subdomains.  Every url has a few keys that a rule could
name: the last labels of its host with the first characters of its path, for
each shape (labels, path length) that occurs among the rules.

A plain Bloom filter of the listed keys would also accept some keys that are
not listed.  The cascade encodes those false positives in a second filter,
the listed keys that the second accepts in a third, and so on until none is
left.  Because the false positives are taken from all keys of the whole table,
membership is exact for that table, and judging a url takes no join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.common import ascii_lower, stored

# The filters travel inside the query plan; a million keys take about 3 MB.
MAX_RULES = 1_000_000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _positions(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


class BloomLevel:
    """One Bloom filter as 64-bit words that a SQL expression can test."""

    def __init__(self, keys: DataFrame, count: int, level: int, wrong: float):
        self.level = level
        self.hashes = max(1, round(-math.log2(wrong)))
        self.bits = 64 * math.ceil(max(1, count) * self.hashes / math.log(2) / 64)
        position = F.explode(F.array(*_positions(F.col("key"), level, self.bits, self.hashes)))
        words = (
            keys.select(position.alias("p"))
            .groupBy(F.expr("p div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))").alias("value"))
            .collect()
        )
        filled = dict((row["word"], row["value"]) for row in words)
        self.words = [filled.get(i, 0) for i in range(self.bits // 64)]

    def accepts(self, key: Column) -> Column:
        words = F.lit(self.words).cast("array<bigint>")
        found = F.lit(True)
        for p in _positions(key, self.level, self.bits, self.hashes):
            word = F.element_at(words, (F.floor(p / 64) + 1).cast("int"))
            found = found & (F.getbit(word, (p % 64).cast("int")) == 1)
        return found


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe`` (both with a column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = listed.distinct()
        count = listed.count()
        if count > MAX_RULES:
            raise ValueError(f"{count} keys are more than the {MAX_RULES} that a query plan can carry")
        self.levels: list[BloomLevel] = []
        if not count:
            return
        keys = universe.agg(F.approx_count_distinct("key")).first()[0]
        # The first level lets through about as many unlisted keys as there are listed ones.
        wrong = min(0.5, count / max(1, keys))
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        while count:
            level = BloomLevel(inside, count, len(self.levels), wrong)
            self.levels.append(level)
            inside, outside = stored(outside.where(level.accepts(F.col("key"))).distinct(), "cascade"), inside
            count, wrong = inside.count(), 0.5

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.accepts(key) & ~found
        return found


def _rule_parts(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.lower(), slash + path


def _candidate_keys(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The keys of a url that have the shape of some rule."""
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in map(_rule_parts, rules)})
    return F.array_distinct(
        F.array(
            *(
                F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))
                for labels, length in shapes
            )
        )
    )


def judge_urls(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fitting rule decides; a rule in both lists blocks.  A url that
    no rule fits, also a null one or one without ``://``, gets ``default`` and
    a null ``rule``.  Repeated pages are judged alike.  Columns of the input
    that have one of the four new names are replaced.
    """
    spark = pages.sparkSession
    url = pages[url_col]
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    if not allow and not block:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    clean = lambda rules: ["".join(_rule_parts(rule)) for rule in rules]
    keys = _candidate_keys(F.col("host"), F.col("path"), [*allow, *block])
    universe = judged.select(F.explode(keys).alias("key"))
    listed = lambda rules: spark.range(1).select(F.explode(F.lit(clean(rules)).cast("array<string>")).alias("key"))
    allowed, blocked = BloomCascade(listed(allow), universe), BloomCascade(listed(block), universe)
    fits = F.filter(keys, lambda key: allowed.contains(key) | blocked.contains(key))
    longest = F.array_max(F.transform(fits, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))
    verdict = (
        F.when(F.col("rule").isNull(), default).when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    )
    return judged.withColumn("rule", longest["key"]).withColumn("verdict", verdict)
