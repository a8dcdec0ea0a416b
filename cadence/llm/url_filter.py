"""Allow or block pages by lists of hosts and paths.

A blocked Bloom filter over the listed hosts and paths discards almost every
address that no rule names, inside the scan and without a shuffle. Possible
hits go on to an exact join with the list, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import lower_ascii, named, unused

RESULTS = ("host", "path", "rule", "verdict")
PROBES = 4


def canonical_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both empty when it has no ``://``."""
    start = F.instr(url, F.lit("://"))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _mask(key: Column) -> Column:
    """The bits of a 64-bit block that stand for a key: one for each of ``PROBES`` parts of its hash."""
    bits = F.lit(0).cast("long")
    for probe in range(PROBES):
        shift = F.shiftrightunsigned(key, 40 + 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
    return bits


def _filter_blocks(keys: DataFrame, blocks: int) -> Column:
    """The filter as one array of ``blocks`` longs, from a table of hashed keys."""
    filled = keys.groupBy(F.pmod("key", F.lit(blocks)).alias("block")).agg(
        F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").alias("block"))
    return every.join(filled, "block", "left").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(
            "block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))),
            lambda b: b["bits"])).scalar()


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               max_blocks: int = 1 << 17) -> DataFrame:
    """Judge every address by the longest rule that fits it.

    ``rules`` has the columns host (lower case), path and verdict (``allow`` or
    ``block``). A rule fits its host and all subdomains when the address's path
    starts with the rule's. Returns the caller's rows with host, path, rule (host
    and path together, null when none fits) and verdict. What no rule names is
    allowed.

    The filter takes 16 bits per rule and at most ``max_blocks`` blocks of 8 bytes.
    With more rules than those hold, more addresses reach the exact join; the result
    is the same. Null addresses and ones without ``://`` have an empty host and path.
    Of rules with the same host and path, ``block`` wins. Either table may be empty.
    """
    pages = pages.drop(*(set(RESULTS) - {url}))
    host, path = canonical_parts(named(url).cast("string"))
    pages = pages.withColumns({"host": host, "path": path})
    rules = rules.select("host", "path", "verdict").dropna().withColumns({
        "labels": F.size(F.split("host", r"\.")), "start": F.char_length("path")})

    wanted = max(1, rules.count() // 4)
    blocks = min(max_blocks, 1 << (wanted - 1).bit_length())
    bloom = _filter_blocks(rules.select(F.xxhash64("host", "path").alias("key")), blocks)
    # How many labels and how long a path the rules have: few combinations for any list.
    shapes = rules.agg(F.collect_set(F.struct("labels", "start"))).scalar()

    addresses = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    candidates = (
        addresses.select("host", "path", labels.alias("parts"), F.explode(shapes).alias("shape"))
        .where((F.size("parts") >= F.col("shape.labels"))
               & (F.char_length("path") >= F.col("shape.start")))
        .select("host", "path",
                F.array_join(F.slice("parts", -F.col("shape.labels"), F.col("shape.labels")), ".")
                .alias("rule_host"),
                F.substr("path", F.lit(1), F.col("shape.start")).alias("rule_path"))
        .withColumn("key", F.xxhash64("rule_host", "rule_path")))
    block = F.get(bloom, F.pmod("key", F.lit(blocks)).cast("int"))
    mask = _mask(F.col("key"))
    possible = candidates.where(block.bitwiseAND(mask) == mask).drop("key")

    (best,) = unused(pages, "best")
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    decided = possible.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max(F.struct(F.char_length(rule).alias("length"), F.char_length("rule_host").alias("hosts"),
                       "verdict", rule.alias("rule"))).alias(best))
    kept = [c for c in pages.columns if c not in ("host", "path")]
    return pages.join(decided, ["host", "path"], "left").select(
        *[named(c) for c in kept], "host", "path", F.col(f"{best}.rule").alias("rule"),
        F.coalesce(f"{best}.verdict", F.lit("allow")).alias("verdict"))
