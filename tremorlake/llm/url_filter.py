"""URL filtering with allow/block lists and association rules mined from labelled URLs.

FP-growth finds the URL token itemsets that frequently occur with a label; when URLs have too many
tokens for it, a level-wise (Apriori) search is used instead. Itemsets that predict the label with
enough confidence become rules, which are matched against all URLs through an inverted index.
No Python runs on the executors.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_remove,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.url_rules import (
    ALLOW,
    BLOCK,
    match_longest_rules,
    url_host,
    url_path,
    url_tokens,
)
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import ScratchTables, materialize

# Keywords that flag a host as advertising, gambling, pharmacy spam or pornography.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.9
MIN_EXAMPLES = 2

# FP-growth emits up to 2^n itemsets for n tokens. This limit affects the algorithm, not the rules.
_FP_GROWTH_TOKENS = 10


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels (`url`, `verdict`) for bootstrapping when no URL has been reviewed yet.

    A URL is blocked if its host contains one of `words`. Mining generalizes to co-occurring tokens.
    """
    spam_tokens = array(*(lit(f"host:{word}") for word in words))
    is_spam = arrays_overlap(url_tokens("url"), spam_tokens)
    return pages.select("url", when(is_spam, BLOCK).otherwise(ALLOW).alias("verdict"))


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Mine association rules from (`url`, `verdict`) rows, ignoring duplicates and nulls.

    A rule must hold for at least a fraction `min_support` of the examples and at least
    `min_examples` of them. It is pruned if it still reaches `min_confidence` with one token
    removed. The search is exact: it uses all tokens of every example and skips only itemsets that
    are guaranteed to be infrequent or pruned.

    Returns:
        Each rule's sorted `tokens`, `verdict`, `confidence` and `support` (a count), and `key`, its
        rarest token, which serves as its key in the inverted index.
    """
    valid_labels = labelled.filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    with ScratchTables(labelled.sparkSession) as scratch:
        examples = scratch.write(
            valid_labels.select("url", "verdict")
            .distinct()
            .select(monotonically_increasing_id(), "verdict", url_tokens("url"))
            .toDF("example", "verdict", "tokens")
        )
        min_count = max(1, math.ceil(max(min_examples, min_support * examples.count())))
        is_extendable = _is_extendable(min_count, min_confidence)

        occurrences = examples.select(
            "example", "verdict", explode("tokens").alias("token")
        )
        example_set_hash = array(
            *(bit_xor(xxhash64(lit(seed), "example")) for seed in range(2))
        )
        frequent_tokens = scratch.write(
            occurrences.groupBy("token")
            .agg(*_verdict_counts(), example_set_hash.alias("holders"))
            .filter(col("size") >= min_count)
        )
        # Tokens that occur in the same examples (compared by 128-bit hash) are mined as one item.
        token_groups = scratch.write(
            frequent_tokens.filter(is_extendable)
            .groupBy("holders", "size", "blocked")
            .agg(F.min("token").alias("token"), collect_list("token").alias("twins"))
        )
        baskets = scratch.write(
            salted_join(
                occurrences, token_groups.select("token"), ["token"], sizes=token_groups
            )
            .groupBy("example", "verdict")
            .agg(sort_array(collect_list("token")).alias("tokens"))
        )
        num_baskets, max_basket_size = baskets.agg(
            count("*"), F.max(size("tokens"))
        ).first()
        if num_baskets and max_basket_size > _FP_GROWTH_TOKENS:
            itemsets = _mine_itemsets_by_level(
                baskets,
                _singleton_itemsets(token_groups),
                min_count,
                is_extendable,
                scratch,
            )
        else:
            # Subtract half an example so that rounding cannot raise the threshold.
            fp_growth = FPGrowth(
                minSupport=min(1.0, (min_count - 0.5) / max(num_baskets, 1))
            )
            items = baskets.select(
                array_append("tokens", col("verdict")).alias("items")
            )
            itemsets = scratch.write(
                fp_growth.fit(items).freqItemsets.filter(col("freq") >= min_count)
            )

        single_token_rules = _derive_confident_rules(
            _to_fp_growth_itemsets(_singleton_itemsets(frequent_tokens), min_count),
            min_confidence,
        )
        minimal_rules = _prune_redundant_rules(
            scratch.write(_derive_confident_rules(itemsets, min_confidence))
        )
        multi_token_rules = _expand_equivalent_tokens(
            scratch.write(minimal_rules.filter(size("tokens") > 1)), token_groups
        )
        return materialize(
            _key_by_rarest_token(
                single_token_rules.unionByName(multi_token_rules), frequent_tokens
            )
        )


def match_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the best matching rule for each distinct `url` that contains all `tokens` of a rule.

    The highest confidence wins; ties prefer block, then higher support. A URL is compared only
    with the rules indexed under one of its own tokens.
    """
    postings = urls.select("url", url_tokens("url").alias("present"))
    postings = postings.withColumn("key", explode("present"))
    return (
        salted_join(postings, mined_rules, ["key"])
        .filter(size(array_except("tokens", "present")) == 0)
        .groupBy("url")
        .agg(F.max(struct("confidence", "verdict", "support", "tokens")).alias("best"))
        .select("url", "best.*")
    )


def classify_urls(
    pages: DataFrame, list_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Assign a verdict to each row of `pages`, which must have `page_id` and `url`.

    A match in `list_rules`, as selected by `match_longest_rules`, takes precedence. Otherwise the
    best match in `mined_rules` applies, and unmatched URLs are allowed. A null URL, or one without
    `://`, has an empty host and path and is allowed. Null ids and duplicate rows are preserved.

    Returns:
        `page_id`, `host`, `path`, the allow/block list `rule` or null, `verdict`, and the
        `mined_tokens` and `confidence` of the best mined rule or null.
    """
    page_urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    url_counts = materialize(page_urls.groupBy("url").agg(count("*").alias("size")))
    list_matches = match_longest_rules(url_counts, list_rules)
    mined_matches = match_rules(url_counts, mined_rules).withColumnRenamed(
        "verdict", "mined_verdict"
    )
    decisions = list_matches.join(mined_matches, "url", "full")
    return salted_join(page_urls, decisions, ["url"], "left", sizes=url_counts).select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        coalesce("verdict", "mined_verdict", lit(ALLOW)).alias("verdict"),
        col("tokens").alias("mined_tokens"),
        "confidence",
    )


def _verdict_counts() -> tuple[Column, Column]:
    return count("*").alias("size"), count_if(col("verdict") == BLOCK).alias("blocked")


def _singleton_itemsets(token_counts: DataFrame) -> DataFrame:
    return token_counts.select(array("token").alias("tokens"), "size", "blocked")


def _leave_one_out_subsets() -> Column:
    return transform("tokens", lambda token: array_remove("tokens", token))


def _is_extendable(min_count: int, min_confidence: float) -> Column:
    """Check from its `size` and `blocked` counts whether an itemset can be part of a longer rule.

    This requires a frequent verdict and enough counterexamples for a frequent superset to fall
    below `min_confidence`. A confident itemset can still qualify: a mostly allowed host may have a
    subset of blocked URLs.
    """
    blocked = col("blocked")
    allowed = col("size") - col("blocked")

    def is_extendable_for_verdict(support: Column, counterexamples: Column) -> Column:
        return (support >= min_count) & (
            min_count / (min_count + counterexamples) < min_confidence
        )

    return is_extendable_for_verdict(blocked, allowed) | is_extendable_for_verdict(
        allowed, blocked
    )


def _mine_itemsets_by_level(
    baskets: DataFrame,
    singletons: DataFrame,
    min_count: int,
    is_extendable: Column,
    scratch: ScratchTables,
) -> DataFrame:
    """Mine the frequent itemsets that could survive pruning, adding one token per pass (Apriori).

    An itemset is kept if all its leave-one-out subsets were kept, are extendable, and have higher
    support. A token that excludes no example cannot change the confidence of the itemset or of any
    superset.
    """
    projected_baskets = scratch.write(
        baskets.groupBy(col("tokens").alias("endings"))
        .agg(*_verdict_counts())
        .withColumn("basket", monotonically_increasing_id())
    ).withColumn("prefix", array().cast("array<string>"))
    basket_cols = ("basket", "size", "blocked")
    levels, frontier = [singletons], singletons
    with ScratchTables(baskets.sparkSession) as iteration_scratch:
        while True:
            length = len(levels) + 1
            candidates = (
                projected_baskets.select(
                    "*", posexplode("endings").alias("place", "first")
                )
                .withColumn(
                    "second", expr("explode(slice(endings, place + 2, size(endings)))")
                )
                .select(
                    *basket_cols,
                    concat("prefix", array("first", "second")).alias("tokens"),
                )
            )
            level = scratch.write(
                candidates.groupBy("tokens")
                .agg(F.sum("size").alias("size"), F.sum("blocked").alias("blocked"))
                .filter(expr("greatest(blocked, size - blocked)") >= min_count)
                .withColumn("part", explode(_leave_one_out_subsets()))
                .join(
                    frontier.selectExpr("tokens AS part", "size AS part_size"), "part"
                )
                .groupBy("tokens", "size", "blocked")
                .agg(count_if(col("part_size") > col("size")).alias("wider_parts"))
                .filter(col("wider_parts") == length)
                .drop("wider_parts")
            )
            levels.append(level)
            frontier = level.filter(is_extendable)
            if frontier.isEmpty():
                return _to_fp_growth_itemsets(
                    reduce(DataFrame.unionByName, levels), min_count
                )
            frontier_keys = frontier.select("tokens")
            projected_baskets = iteration_scratch.write(
                salted_join(
                    candidates, frontier_keys, ["tokens"], "left_semi", sizes=frontier
                )
                .groupBy(*basket_cols, F.slice("tokens", 1, length - 1).alias("prefix"))
                .agg(
                    sort_array(collect_list(element_at("tokens", -1))).alias("endings")
                )
                .filter(size("endings") > 1)
            )
            iteration_scratch.clear(keep_last=1)


def _to_fp_growth_itemsets(itemset_counts: DataFrame, min_count: int) -> DataFrame:
    """Convert counts to FP-growth's format: each itemset alone and with each frequent verdict."""
    variants = [
        (col("tokens"), col("size")),
        (array_append("tokens", BLOCK), col("blocked")),
        (array_append("tokens", ALLOW), col("size") - col("blocked")),
    ]
    rows = (
        struct(items.alias("items"), freq.alias("freq")) for items, freq in variants
    )
    return itemset_counts.select(inline(array(*rows))).filter(col("freq") >= min_count)


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into one row per combination of equivalent tokens."""
    max_tokens = rules.agg(F.max(size("tokens"))).first()[0]
    if not max_tokens:
        return rules
    expanded = (
        rules.withColumn("token", explode("tokens"))
        .join(token_groups, "token")
        .groupBy(*rules.columns)
        .agg(collect_list("twins").alias("choices"))
    )
    choice_cols = [f"chosen_{index}" for index in range(max_tokens)]
    for index, name in enumerate(choice_cols):
        expanded = expanded.withColumn(name, explode_outer(get("choices", index)))
    tokens = sort_array(array_compact(array(*choice_cols)))
    return expanded.withColumn("tokens", tokens).select(*rules.columns)


def _derive_confident_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return the rules where support(tokens, verdict) / support(tokens) >= `min_confidence`."""
    verdicts = array(lit(ALLOW), lit(BLOCK))
    supports = itemsets.select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        get(array_intersect("items", verdicts), 0).alias("verdict"),
        col("freq").alias("support"),
    )
    totals = supports.filter(col("verdict").isNull()).select(
        "tokens", col("support").alias("all")
    )
    return (
        supports.filter(col("verdict").isNotNull())
        .join(totals, "tokens")
        .withColumn("confidence", col("support") / col("all"))
        .filter(col("confidence") >= min_confidence)
        .select("tokens", "verdict", "confidence", "support")
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = rules.select(
        "tokens", "verdict", explode(_leave_one_out_subsets()).alias("simpler")
    )
    confident = rules.select(col("tokens").alias("simpler"), "verdict")
    redundant = subsets.join(confident, ["simpler", "verdict"], "left_semi")
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _key_by_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    return (
        rules.withColumn("token", explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy(*rules.columns)
        .agg(F.min(struct("size", "token"))["token"].alias("key"))
    )
