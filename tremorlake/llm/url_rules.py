"""URL parsing and allow/block list matching by host and path, using only the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
)

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing only A-Z.

    The result is empty if the URL is null or has no `://`.
    """
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Split a URL into distinct alphabetic tokens prefixed by component, such as `host:casino`."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(
            tokenize_part("host:", 1),
            tokenize_part("path:", 2),
            tokenize_part("query:", 3),
        )
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a small DataFrame of (`verdict`, `rule`) pairs, e.g. ("block", "example.org/ads/")."""
    rows = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(0, 1, numPartitions=1).select(inline(typed_rows))


def match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each distinct `url` with a match.

    A rule is a host followed by a path prefix. It matches URLs on that host or its subdomains whose
    path starts with the prefix. Ties on length prefer the longer host, then block. Rules with a
    null field or no host are ignored. The rule table may be arbitrarily large.
    """
    host = substring_index("rule", "/", 1)
    parsed_rules = rules.dropna(subset=["verdict", "rule"]).select(
        translate(host, _UPPER, _LOWER).alias("domain"),
        substr("rule", length(host) + 1).alias("prefix"),
        "rule",
        "verdict",
    )
    parsed_rules = parsed_rules.filter(col("domain") != "")
    max_depth = (
        parsed_rules.agg(F.max(_count_host_labels(col("domain")))).first()[0] or 1
    )

    depths = sequence(lit(1), least(_count_host_labels(col("host")), lit(max_depth)))
    candidates = (
        urls.select("url", url_host("url").alias("host"))
        .withColumn("depth", explode(depths))
        .select("url", expr("substring_index(host, '.', -depth)").alias("domain"))
    )
    # Look up prefixes by distinct length so that the join does not fan out per rule of a host.
    prefix_lengths = parsed_rules.select(
        "domain", length("prefix").alias("length")
    ).distinct()
    prefixes = salted_join(candidates, prefix_lengths, ["domain"]).select(
        "url", "domain", left(url_path("url"), "length").alias("prefix")
    )
    priority = struct(length("rule"), length("domain"), "verdict", "rule")
    return (
        salted_join(prefixes, parsed_rules, ["domain", "prefix"])
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_url_part(url: ColumnOrName, group_index: int) -> Column:
    return regexp_extract(
        coalesce(as_column(url), lit("")), _URL_PARTS_PATTERN, group_index
    )


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))
