"""URL rules found through a blocked Bloom filter.

A URL can only be ruled by the domains above its host and the beginnings of its
path.  Each of these combinations is looked up in a Bloom filter of all rules, which
is cut into 64-bit blocks: one block holds all bits of a key, so a lookup is one
lookup.  The filter grows with the rules.  Up to a fixed size it is sent to every task,
beyond that it is joined by block.  Combinations that pass are then joined with the
rules themselves, which removes those that passed by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.tables import stored

SENT_BLOCKS = 1 << 18       # 64-bit blocks of a filter that is sent to every task: at most a few MB
BITS_PER_KEY, KEYS_PER_BLOCK = 4, 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path; both empty for null or without ``://``."""
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.substr(url, found + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def filter_block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def filter_bits(key: Column) -> Column:
    """The bits of a key inside its block."""
    hashed = F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(63).cast("int")) for i in range(BITS_PER_KEY)]
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", sent_blocks: int = SENT_BLOCKS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's.  The longest fitting rule
    (host and path together, then host alone) decides; ``otherwise`` is the verdict where
    none fits, and ``rule`` is null there.  Of rules with equal host and path the
    alphabetically last verdict counts, so block beats allow; rules with a null are left
    out.  One row per input row, repeated rows included.  Other columns are not read.
    A filter of more than ``sent_blocks`` blocks is joined instead of sent to every task.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.struct(F.col("host").alias("h"), F.col("path").alias("p")).alias("key"), "verdict"))
    n_rules, lengths = rules.agg(F.count("*"), F.collect_set(F.char_length("key.p"))).first()
    n_blocks = max(1, n_rules // KEYS_PER_BLOCK)
    blocks = rules.groupBy(filter_block(F.col("key"), n_blocks).alias("block")).agg(
        F.bit_or(filter_bits(F.col("key"))).alias("set"))
    # a stored filter lets Spark split the lookups of a common block between tasks
    blocks = F.broadcast(blocks) if n_blocks <= sent_blocks else stored(blocks, "rule_filter").hint("merge")

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(
        ".", F.slice(labels, i, F.size(labels))))
    starts = F.transform(F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"),
                                  lambda n: n <= F.char_length("path")), lambda n: F.substring("path", F.lit(1), n))
    keys = (urls.select("host", "path", F.explode(domains).alias("h"), starts.alias("starts"))
            .select("host", "path", "h", F.explode("starts").alias("p"))
            .select("host", "path", F.struct("h", "p").alias("key")))
    bits = filter_bits(F.col("key"))
    possible = (keys.withColumn("block", filter_block(F.col("key"), n_blocks)).join(blocks, "block")
                .where(F.col("set").bitwiseAND(bits) == bits).select("host", "path", "key"))
    length = F.struct(F.char_length("key.h") + F.char_length("key.p"), F.char_length("key.h"))
    decided = (possible.join(rules, "key").groupBy("host", "path")
               .agg(F.max_by(F.struct(F.concat("key.h", "key.p").alias("rule"), "verdict"), length).alias("best")))
    return urls.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
