"""URL filtering by host-and-path rules: a blocked Bloom filter ahead of an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4096
BITS_PER_RULE = 4

#: The verdict of every URL, by comparing all URLs with all rules (tables ``urls`` and ``rules``).
BRUTE_FORCE_SQL = """
WITH parts AS (
    SELECT page_id, url,
           translate(regexp_extract(url, '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM urls),
hits AS (
    SELECT p.page_id, r.host || r.path AS rule, r.verdict,
           row_number() OVER (PARTITION BY p.page_id
                              ORDER BY length(r.host || r.path) DESC, length(r.host) DESC) AS nth
    FROM parts p JOIN rules r
      ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path))
SELECT p.page_id, coalesce(p.host, '') AS host, coalesce(p.path, '') AS path, h.rule,
       coalesce(h.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN hits h ON p.page_id = h.page_id AND h.nth = 1
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for a NULL URL or one without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(_lower_ascii(host), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is missing."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def _block(host: Column, path: Column) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(BLOCKS)).cast("int")


def _bits(host: Column, path: Column) -> Column:
    """The bits a rule sets inside its one block: six hash bits choose each of them."""
    second = F.xxhash64(path, host)
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_RULE):
        place = F.shiftrightunsigned(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(rules: DataFrame) -> DataFrame:
    """One row with the filter as an array of ``BLOCKS`` 64-bit blocks. Its size is fixed:
    more rules make it pass more URLs to the exact join, never fewer."""
    used = rules.groupBy(_block(F.col("host"), F.col("path")).alias("block")).agg(
        F.bit_or(_bits(F.col("host"), F.col("path"))).alias("bits"))
    blocks = rules.sparkSession.range(BLOCKS).select(F.col("id").cast("int").alias("block"))
    filled = blocks.join(used, "block", "left").select("block", F.coalesce("bits", F.lit(0)).alias("bits"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))),
                                  lambda b: b["bits"]).alias("blocks"))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains when the
    URL's path starts with the rule's path. Of the rules that fit, the one with the longest
    host and path together wins (then the longest host, then the greatest verdict). Rules
    with a NULL host, path or verdict are ignored.

    Returns the columns of ``pages`` with host, path, rule and verdict; input columns under
    those names are replaced. NULL URLs and URLs without ``://`` have an empty host and path.
    Without a fitting rule, ``rule`` is NULL and ``verdict`` is ``default``. Repeated rows
    stay repeated.

    For each URL only the host suffixes and path prefixes of the sizes that rules have are
    looked up in the Bloom filter; what it lets through is joined with the rules themselves.
    """
    rules = (rules.select(_lower_ascii(F.col("host")).alias("host"), "path", "verdict").na.drop()
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    sizes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("depths"),
                      F.collect_set(F.length("path")).alias("lengths"))
    known = bloom_filter(rules).crossJoin(sizes)
    parts = (pages.drop("host", "path", "rule", "verdict")
             .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}))
    keep = parts.columns
    labels = F.split("host", r"\.")
    hosts = F.transform(F.filter("_depths", lambda d: d <= F.size(labels)),
                        lambda d: F.call_function("substring_index", F.col("host"), F.lit("."), -d))
    paths = F.transform(F.filter("_lengths", lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(
        h.alias("rule_host"), p.alias("rule_path")))))

    def possible(pair: Column) -> Column:
        bits = _bits(pair["rule_host"], pair["rule_path"])
        return F.get("_blocks", _block(pair["rule_host"], pair["rule_path"])).bitwiseAND(bits) == bits

    row = [F.struct(*keep).alias("_page"), F.monotonically_increasing_id().alias("_row")]
    hits = (parts.crossJoin(F.broadcast(known.toDF("_blocks", "_depths", "_lengths")))
            .select(*row, F.filter(pairs, possible).alias("_hits"))
            .select("_page", "_row", F.explode_outer("_hits").alias("_hit")))
    listed = rules.select(F.struct(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).alias("_hit"),
                          F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("depth"),
                                   F.concat("host", "path").alias("rule"), "verdict").alias("_rule"))
    best = hits.join(listed, "_hit", "left").groupBy("_row").agg(
        F.first("_page").alias("_page"), F.max("_rule").alias("_rule"))
    return best.select("_page.*", F.col("_rule.rule").alias("rule"),
                       F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"))
