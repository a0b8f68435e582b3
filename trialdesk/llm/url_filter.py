"""Exact allow and block decisions on URLs with a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others through.  As all
keys that will ever be asked for are known - they are the keys of the corpus -
those others can be found and encoded in a second filter, the listed keys that
the second one wrongly catches in a third, and so on until none are left.  A key
is listed exactly if the first level that does not hold it is an even one.

The cascade travels inside the query, so URLs are judged where they are read,
without a join.  Its first filter gets the more bits a listed key, the more other
keys there are, so that few of those pass.  Where a filter would still have to
hold too many keys, URLs are joined with the lists instead, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialdesk.session import checkpoint_dir

#: Least bits for each key and probes for each lookup in one filter.
BITS_PER_KEY = 8
PROBES = 4
#: Most keys that one filter may hold; it then takes 16 MB, the most for any filter.
MAX_LISTED = 16_000_000

ALLOW, BLOCK = "allow", "block"
Rule = tuple[str, str, str]  # verdict, host, start of the path


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def probe_bits(key: Column, level: int, size: int) -> list[Column]:
    """The bits of a key in a filter of ``size`` bits, by double hashing."""
    code = F.xxhash64(key, F.lit(level))
    first, second = F.shiftrightunsigned(code, 32), code.bitwiseAND(0x7FFFFFFF)
    return [F.pmod(first + second * i, F.lit(size)) for i in range(PROBES)]


def filter_bits(held: int, others: int, max_listed: int) -> int:
    """Size of a filter that lets about as many other keys through as it holds, within the most bits allowed.

    A key passes all probes with a probability of about (probes / bits a key) ** probes."""
    wanted = held * max(BITS_PER_KEY, PROBES * (others / held) ** (1 / PROBES))
    return max(64, -(-int(min(wanted, max_listed * BITS_PER_KEY)) // 64) * 64)


class BloomCascade:
    """Exact membership of a listed set within a known universe of keys."""

    def __init__(self, keys: DataFrame, max_listed: int = MAX_LISTED):
        """``keys``: distinct (key, listed) rows of the whole universe.

        Keys themselves stay on the executors; what comes back for each level
        is its filter, whose size follows the number of keys that it holds.
        ``complete`` is false, and the cascade of no use, if a filter would have
        to hold more than ``max_listed``."""
        self.levels: list[tuple[int, Column]] = []
        self.complete = True
        sides = [keys.where("listed").select("key"), keys.where("not listed").select("key")]
        while size := sides[0].count():
            if size > max_listed:
                self.complete = False
                break
            level = len(self.levels)
            bits = filter_bits(size, sides[1].count() if level == 0 else 0, max_listed)
            words = {r["word"]: r["bits"] for r in
                     sides[0].select(F.explode(F.array(*probe_bits(F.col("key"), level, bits))).alias("bit"))
                     .groupBy(F.shiftright("bit", 6).alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).collect()}
            listing = ",".join(str(words.get(i, 0)) for i in range(bits // 64))
            self.levels.append((bits, F.split(F.lit(listing), ",").cast("array<bigint>")))
            sides = [sides[1].where(self.caught(F.col("key"), level)), sides[0]]

    def caught(self, key: Column, level: int) -> Column:
        """Whether one level's filter holds a key, or seems to."""
        size, words = self.levels[level]
        hit = lambda bit: F.getbit(F.get(words, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(63).cast("int")) == 1
        return reduce(Column.__and__, map(hit, probe_bits(key, level, size)))

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is a listed one."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.caught(key, level), answer).otherwise(level % 2 == 1)
        return answer


def rule_candidates(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Every ``host/path`` a rule could have to fit a URL, the longest first.

    Those are the end of the host and the start of the path with as many labels
    and characters as some rule has, so a host may have any number of parents."""
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    shapes = sorted({(domain.count(".") + 1, len(start)) for _, domain, start in rules}, reverse=True)
    fitting = [F.when((labels >= n) & (F.length(path) >= size),
                      F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size))) for n, size in shapes]
    return F.filter(F.array(*fitting).cast("array<string>"), lambda c: c.isNotNull())


def judged_by_join(parts: DataFrame, rules: list[Rule], blocked_hosts: DataFrame) -> DataFrame:
    """(..., host, path, rule, verdict) of every URL part row, by joins with the rules and hosts."""
    known = (parts.sparkSession.createDataFrame([(host + start, verdict == BLOCK) for verdict, host, start in rules],
                                                "rule STRING, blocks BOOLEAN")
             .groupBy("rule").agg(F.max("blocks").alias("blocks")))
    deciding = (parts.select("host", "path").distinct()
                .select("host", "path", F.posexplode(rule_candidates(F.col("host"), F.col("path"), rules))
                        .alias("place", "rule"))
                .join(known, "rule").groupBy("host", "path")
                .agg(F.min_by(F.struct("rule", "blocks"), "place").alias("found")))
    hosts = blocked_hosts.select("host").distinct().withColumn("host_blocked", F.lit(True))
    blocked = F.coalesce("found.blocks", "host_blocked", F.lit(False))
    return (parts.join(deciding, ["host", "path"], "left").join(hosts, "host", "left")
            .select(*parts.columns, F.col("found.rule").alias("rule"),
                    F.when(blocked, F.lit(BLOCK)).otherwise(F.lit(ALLOW)).alias("verdict")))


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_hosts: DataFrame, url_col: str = "url",
               id_col: str = "page_id", max_listed: int = MAX_LISTED) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    The rule with the longest host, then the longest path, decides; ``rule`` is
    its ``host/path``.  A URL without one is blocked if its host is among
    ``blocked_hosts`` (column ``host``) and allowed otherwise.  Null URLs and
    those without ``://`` have an empty host and path and fit no rule."""
    checkpoint_dir(pages.sparkSession)
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    tagged = lambda tag, key: F.concat(F.lit(f"{tag} "), key)
    spark = pages.sparkSession

    asked = parts.select("host", rule_candidates(F.col("host"), F.col("path"), rules).alias("c")).select(F.explode(
        F.concat(F.transform("c", lambda k: tagged(ALLOW, k)), F.transform("c", lambda k: tagged(BLOCK, k)),
                 F.array(tagged("host", F.col("host"))))).alias("key"))
    listed = (spark.createDataFrame([(f"{verdict} {host}{start}",) for verdict, host, start in rules], "key STRING")
              .unionByName(blocked_hosts.where("host IS NOT NULL").select(tagged("host", F.col("host")).alias("key"))))
    universe = (asked.withColumn("listed", F.lit(False)).unionByName(listed.withColumn("listed", F.lit(True)))
                .groupBy("key").agg(F.max("listed").alias("listed"))).checkpoint()
    cascade = BloomCascade(universe, max_listed)
    if not cascade.complete:
        return judged_by_join(parts, rules, blocked_hosts)

    rule = F.get(F.filter(rule_candidates(F.col("host"), F.col("path"), rules),
                          lambda k: cascade.lists(tagged(ALLOW, k)) | cascade.lists(tagged(BLOCK, k))), 0)
    blocked = F.when(F.col("rule").isNotNull(), cascade.lists(tagged(BLOCK, F.col("rule")))).otherwise(
        cascade.lists(tagged("host", F.col("host"))))
    return (parts.withColumn("rule", rule)
            .withColumn("verdict", F.when(blocked, F.lit(BLOCK)).otherwise(F.lit(ALLOW))))


def hosts_naming(pages: DataFrame, terms: list[str], url_col: str = "url") -> DataFrame:
    """The distinct hosts that have one of the terms as a word of their name."""
    host = url_host(F.col(url_col))
    return pages.select(host.alias("host")).distinct().where(
        F.arrays_overlap(F.split("host", r"[.\-]"), F.array(*map(F.lit, terms))))
