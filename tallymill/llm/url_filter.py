"""URL filtering using only DataFrame operations.

A curated allow/block list of hosts and paths takes precedence. All other URLs are classified by
association rules: FP-growth mines frequent token itemsets from blocked examples, and itemsets with
enough support and confidence block every URL that contains all their tokens. FP-growth runtime is
exponential in the number of tokens per URL, so itemsets of long URLs are mined level-wise instead.
There is no limit on URL or rule length.

Counting and matching run on distinct token sets rather than pages, and every join is either a
size-checked broadcast or salted, so the data can be heavily skewed towards one host.
"""

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import named, unique_column_name
from tallymill.operators.joins import lookup_join
from tallymill.storage import materialize, stored_result

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, drug spam or pornography.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")

# Baskets up to this size use FP-growth. This selects the algorithm and does not affect the rules.
_MAX_SHORT_BASKET_SIZE = 10


class UrlListEntry(NamedTuple):
    """An allow/block entry for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z, or ''."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without the query string or fragment, or '' if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def assign_weak_labels(
    pages: DataFrame,
    url_list: Sequence[UrlListEntry],
    spam_words: Sequence[str] = SPAM_WORDS,
    url: str = "url",
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for mining rules without manual labels.

    A matching list entry takes precedence. Other URLs are blocked if the host contains a spam word.
    """
    urls = pages.select(named(url).cast("string").alias("url"))
    spam_tokens = F.lit([f"host:{word}" for word in spam_words]).cast("array<string>")
    host, path = F.col("host"), F.col("path")
    is_spam = F.arrays_overlap(_tokenize_url(host, path), spam_tokens)
    blocked = F.coalesce(
        _find_longest_match(host, path, url_list).verdict == BLOCK, is_spam
    )
    url_parts = {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    return urls.withColumns(url_parts).select("url", blocked.alias("blocked"))


@stored_result
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    min_pages: int = 3,
) -> DataFrame:
    """Mine blocking rules from the ``url`` and ``blocked`` columns, ignoring null labels.

    Each rule has ``tokens``, an ``anchor`` (its rarest token), ``support`` (the fraction of all
    rows that match and are blocked) and ``confidence`` (the fraction of matching rows that are
    blocked). Both metrics are computed over all rows. Supersets of a shorter rule are pruned.

    Args:
        min_pages: Minimum number of blocked rows supporting a rule, regardless of input size.
    """
    url = F.col("url").cast("string")
    blocked = F.col("blocked").cast("boolean")
    page_baskets = materialize(
        labelled.filter(blocked.isNotNull()).select(
            _basket_key(extract_host(url), extract_path(url)).alias("basket"),
            blocked.cast("int").alias("bad"),
        )
    )
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    baskets = materialize(
        page_baskets.withColumn("pages", F.lit(1)).groupBy("basket").agg(*sums)
    )
    num_pages, num_blocked = (total or 0 for total in baskets.agg(*sums).first())
    min_count = max(min_pages, math.ceil(min_support * num_pages), 1)
    frequent_tokens = materialize(
        _explode_tokens(baskets)
        .groupBy("anchor")
        .agg(*sums)
        .filter(F.col("bad") >= min_count)
    )
    # A token that is already a rule on its own cannot be part of a longer minimal rule.
    candidate_tokens = frequent_tokens.filter(_confidence() < min_confidence)
    pruned_baskets = materialize(
        lookup_join(
            _explode_tokens(baskets),
            candidate_tokens.select("anchor"),
            ["anchor"],
            "inner",
        )
        .groupBy("basket", "pages", "bad")
        .agg(F.sort_array(F.collect_list("anchor")).alias("items"))
    )
    merged_baskets = materialize(
        pruned_baskets.groupBy(F.array_join("items", " ").alias("basket")).agg(*sums)
    )
    itemsets = _mine_short_basket_itemsets(page_baskets, pruned_baskets, min_count)
    for level_itemsets in _mine_long_basket_itemsets(
        merged_baskets, candidate_tokens, min_count, min_confidence
    ):
        itemsets = itemsets.union(level_itemsets)
    candidate_rules = _with_anchor_token(
        itemsets.filter(F.size("tokens") > 1), frequent_tokens
    )

    rules = materialize(
        _match_rules(merged_baskets, candidate_rules)
        .groupBy("tokens", "anchor")
        .agg(*sums)
        .unionByName(frequent_tokens.withColumn("tokens", F.array("anchor")))
        .select(
            "tokens",
            "anchor",
            (F.col("bad") / max(num_pages, 1)).alias("support"),
            _confidence().alias("confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )
    rule_key = F.array_join("tokens", " ")
    supersets = _match_rules(rules.select(rule_key.alias("basket")), rules)
    redundant_rules = supersets.filter(rule_key != F.col("basket")).select(
        F.split("basket", " ")
    )
    return rules.join(redundant_rules.toDF("tokens"), "tokens", "anti")


def classify_urls(
    pages: DataFrame,
    url_list: Sequence[UrlListEntry],
    rules: DataFrame,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to every row.

    ``rule`` is the longest matching list entry, such as ``example.com/en/``, and sets the verdict;
    block entries win ties. If no entry matches, a page is blocked when it matches any of the
    ``rules`` from ``mine_rules``, and ``mined_rule`` holds the highest-confidence rule's tokens.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Duplicate rows
    are preserved, and existing columns with the output names are overwritten.
    """
    key_col = unique_column_name("basket", pages)
    mined_col = unique_column_name("mined", pages)
    url_str = named(url).cast("string")
    host = F.col("host")
    path = F.col("path")
    parsed = pages.withColumns(
        {"host": extract_host(url_str), "path": extract_path(url_str)}
    )
    keyed = parsed.withColumn(key_col, _basket_key(host, path))
    best_matches = (
        _match_rules(keyed.select(F.col(key_col).alias("basket")).distinct(), rules)
        .groupBy(F.col("basket").alias(key_col))
        .agg(F.max(F.struct("confidence", "support", "tokens")).tokens.alias(mined_col))
    )
    entry = _find_longest_match(host, path, url_list)
    mined_verdict = F.when(F.col(mined_col).isNull(), ALLOW).otherwise(BLOCK)
    output_cols = {
        "rule": entry.rule,
        "verdict": F.coalesce(entry.verdict, mined_verdict),
        "mined_rule": F.when(entry.isNull(), F.col(mined_col)),
    }
    return (
        lookup_join(keyed, materialize(best_matches), [key_col])
        .withColumns(output_cols)
        .drop(key_col, mined_col)
    )


def _find_longest_match(
    host: Column, path: Column, url_list: Sequence[UrlListEntry]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching entry, or null."""
    sorted_entries = sorted(
        url_list,
        key=lambda entry: (-len(entry.host + entry.path), entry.verdict != BLOCK),
    )
    matches = [
        F.when(
            ((host == entry.host) | host.endswith(f".{entry.host}"))
            & path.startswith(entry.path),
            F.struct(
                F.lit(entry.host + entry.path).alias("rule"),
                F.lit(entry.verdict).alias("verdict"),
            ),
        )
        for entry in sorted_entries
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )


def _tokenize_url(host: Column, path: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens, prefixed with ``host:`` or ``path:``."""

    def tokenize_with_prefix(part: Column, prefix: str) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_union(
        tokenize_with_prefix(host, "host:"), tokenize_with_prefix(path, "path:")
    )


def _basket_key(host: Column, path: Column) -> Column:
    """Concatenate a URL's sorted tokens into a grouping and join key."""
    return F.array_join(F.sort_array(_tokenize_url(host, path)), " ")


def _explode_tokens(baskets: DataFrame) -> DataFrame:
    tokens = F.array_remove(F.split("basket", " "), "")
    return baskets.withColumn("anchor", F.explode(tokens))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules it matches, using anchor tokens as an inverted index."""
    candidates = lookup_join(_explode_tokens(baskets), rules, ["anchor"], "inner")
    return candidates.filter(
        F.size(F.array_except("tokens", F.split("basket", " "))) == 0
    )


def _confidence() -> Column:
    return F.col("bad") / F.col("pages")


def _mine_short_basket_itemsets(
    page_baskets: DataFrame, pruned_baskets: DataFrame, min_count: int
) -> DataFrame:
    """Run FP-growth on short baskets to find itemsets in at least ``min_count`` blocked rows."""
    is_blocked = F.col("bad") > 0
    short_baskets = pruned_baskets.filter(
        is_blocked & (F.size("items") <= _MAX_SHORT_BASKET_SIZE)
    ).select("basket", "items")
    transactions = materialize(
        lookup_join(
            page_baskets.filter(is_blocked), short_baskets, ["basket"], "inner"
        ).select("items")
    )
    itemsets = transactions.limit(0)
    if (count := transactions.count()) >= min_count:
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / count)
            .fit(transactions)
            .freqItemsets
        )
    return itemsets.select(F.array_sort("items").alias("tokens"))


def _mine_long_basket_itemsets(
    baskets: DataFrame,
    candidate_tokens: DataFrame,
    min_count: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield the ``tokens`` of minimal rules that match a long blocked basket, one size at a time.

    Counts cover all baskets, including short ones. An itemset is extended while it is frequent but
    below ``min_confidence``, and pruned if no minimal rule can contain it: either none of its
    baskets reaches ``min_confidence``, or it matches the same pages with one token removed. The
    latter avoids a combinatorial explosion over the fixed tokens of a templated path.
    """
    items = F.split("basket", " ")
    is_long_blocked = (F.col("bad") > 0) & (F.size(items) > _MAX_SHORT_BASKET_SIZE)
    if baskets.filter(is_long_blocked).isEmpty():
        return
    extension_tokens = F.filter(items, lambda token: token > F.element_at("tokens", -1))
    immediate_subsets = F.transform(
        "tokens", lambda token: F.array_remove("tokens", token)
    )
    frontier = candidate_tokens.select(F.array("anchor").alias("tokens"), "pages")
    while not frontier.isEmpty():
        candidates = materialize(
            _match_rules(
                baskets, _with_anchor_token(frontier.select("tokens"), candidate_tokens)
            )
            .withColumn("added", F.explode(extension_tokens))
            .groupBy(F.array_append("tokens", F.col("added")).alias("tokens"))
            .agg(
                F.sum("pages").alias("pages"),
                F.sum("bad").alias("bad"),
                (
                    F.bool_or(is_long_blocked)
                    & F.bool_or(_confidence() >= min_confidence)
                ).alias("viable"),
            )
            .filter(F.col("viable") & (F.col("bad") >= min_count))
        )
        subsets = candidates.withColumn("part", F.explode(immediate_subsets))
        subsets = subsets.withColumn("part", F.array_join("part", " "))
        subset_counts = frontier.select(F.array_join("tokens", " "), "pages").toDF(
            "part", "part_pages"
        )
        level_itemsets = materialize(
            lookup_join(subsets, subset_counts, ["part"], "inner")
            .filter(F.col("part_pages") > F.col("pages"))
            .groupBy("tokens", "pages", "bad")
            .count()
            .filter(F.col("count") == F.size("tokens"))
        )
        yield level_itemsets.filter(_confidence() >= min_confidence).select("tokens")
        frontier = level_itemsets.filter(_confidence() < min_confidence).select(
            "tokens", "pages"
        )


def _with_anchor_token(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Add each itemset's rarest token as ``anchor``, its key in the inverted index."""
    exploded = materialize(itemsets).withColumn("anchor", F.explode("tokens"))
    return materialize(
        lookup_join(exploded, token_counts, ["anchor"], "inner")
        .groupBy("tokens")
        .agg(F.min(F.struct("pages", "anchor")).anchor.alias("anchor"))
    )
