"""URL-based page filtering using only built-in Spark functions.

A curated list of host and path rules takes precedence. Unlisted URLs fall back to association rules: FP-growth mines
URL token sets that predict blocked examples, and an inverted index matches them to URLs. Among thousands of candidates
some score well by chance, so a rule must pass validation on held-out pages before it is used for blocking.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from gangway.functions.columns import ColumnLike, as_column
from gangway.llm.rows import sanitize_text, with_lookup_columns
from gangway.llm.spans import bind_once
from gangway.operators.lookup import broadcast_if_small
from gangway.runtime import checkpoint
from gangway.scratch import ScratchFolder, scratch_space

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path, and the remainder (query string and fragment).
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds. The blocked examples that a rule matches must number at least ``min_count``, and make
    up at least ``min_support`` of all examples and ``min_confidence`` of the rule's matches.

    An example with n tokens has 2^n subsets, so FP-growth only receives examples with at most ``max_tokens`` frequent
    tokens. Longer examples are mined level-wise. Both methods yield the same rules, and rule length is unbounded.
    """

    min_support: float = 0.005
    min_confidence: float = 0.9
    min_count: int = 10
    max_tokens: int = 12


@dataclass(frozen=True)
class ValidationConfig:
    """Holdout settings. One in ``folds`` URLs is held out; a rule must match ``min_pages`` of them at ``min_precision`` or better."""

    folds: int = 5
    min_pages: int = 2
    min_precision: float = 0.8

    def holds_out(self, url: ColumnLike) -> Column:
        """Return whether a URL is held out from mining. Duplicate URLs always land in the same split."""
        return crc32(sanitize_text(url)) % self.folds == 0


def url_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: ColumnLike) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: ColumnLike) -> Column:
    """Extract distinct lowercase alphabetic tokens, prefixed by URL component, such as ``host:casino`` or ``path:en``."""

    def tokenize_component(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, group)),
            lit(r"\p{L}+"),
            0,
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_component(1, "host"),
            tokenize_component(2, "path"),
            tokenize_component(3, "query"),
        )
    )


def apply_url_list(pages: DataFrame, entries: DataFrame, url: str = "url") -> DataFrame:
    """Add the ``rule`` (host and path) and ``listed_verdict`` of the longest matching entry, or nulls if none matches.

    ``entries`` has ``host``, ``path`` and ``verdict`` columns and may be of any size. An entry matches its host and all
    subdomains when its path is a prefix of the URL's path. Ties prefer the longer host, then ``block``.
    Entries containing a null are ignored.
    """
    valid_entries = entries.select(
        lower("host").alias("suffix"), col("path").alias("prefix"), "verdict"
    ).dropna()
    lookup = broadcast_if_small(valid_entries.distinct())
    max_labels = lookup.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1

    def host_suffixes(host: Column) -> Column:
        return array_distinct(
            array(
                *(
                    substring_index(host, ".", -n_labels)
                    for n_labels in range(1, max_labels + 1)
                )
            )
        )

    candidates = _distinct_urls(pages, url).select(
        "url", explode(bind_once(url_host("url"), host_suffixes)).alias("suffix")
    )
    matches = candidates.join(lookup, "suffix").filter(
        startswith(url_path("url"), "prefix")
    )
    rule = concat("suffix", "prefix").alias("rule")
    best = F.max(
        struct(
            length(rule).alias("length"),
            length("suffix").alias("host_length"),
            "verdict",
            rule,
        )
    )
    best_matches = matches.groupBy("url").agg(
        best["rule"].alias("rule"), best["verdict"].alias("listed_verdict")
    )
    return with_lookup_columns(pages, sanitize_text(url), checkpoint(best_matches))


def mine_rules(
    examples: DataFrame,
    mining: MiningConfig = MiningConfig(),
    url: str = "url",
    blocked: str = "blocked",
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict the boolean ``blocked``, with their ``confidence`` and ``support``.

    ``index_token`` is each rule's rarest token. Examples are deduplicated by URL and label.
    Rows with a null label are ignored, and empty input yields no rules.
    """
    with scratch_space(examples.sparkSession) as scratch:
        labelled = scratch.keep(_prepare_examples(examples, url, blocked))
        n_examples = labelled.count()
        min_count = max(mining.min_count, math.ceil(mining.min_support * n_examples), 1)
        token_rows = labelled.select("url", "blocked", explode("tokens").alias("token"))
        token_counts = token_rows.groupBy("token").agg(
            count("*").alias("n"), count_if("blocked").alias("n_blocked")
        )
        frequent_tokens = broadcast_if_small(
            token_counts.filter(col("n_blocked") >= min_count)
        )

        tokens = sort_array(collect_list("token")).alias("tokens")
        transactions = (
            token_rows.join(frequent_tokens, "token")
            .groupBy("url", "blocked")
            .agg(tokens)
            .drop("url")
        )
        transactions = scratch.keep(
            transactions.withColumn("long", size("tokens") > mining.max_tokens)
        )
        label_item = when(col("blocked"), array(lit(BLOCK))).otherwise(array())
        baskets = transactions.filter("NOT long").select(
            concat("tokens", label_item).alias("items")
        )
        min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
        mined_rules = (
            FPGrowth(minSupport=min_support, minConfidence=mining.min_confidence)
            .fit(baskets)
            .associationRules
        )
        candidates = mined_rules.filter(col("consequent")[0] == BLOCK).select(
            sort_array("antecedent").alias("rule")
        )
        if not transactions.filter("long AND blocked").isEmpty():
            candidates = candidates.union(
                _mine_long_example_rules(
                    transactions, min_count, mining.min_confidence, scratch
                )
            )
        rarest_token = F.min(struct("n", "token"))["token"].alias("index_token")
        indexed = (
            candidates.withColumn("token", explode("rule"))
            .join(frequent_tokens, "token")
            .groupBy("rule")
            .agg(rarest_token)
        )

        # Recompute support and confidence on all examples, including the long ones excluded from FP-growth.
        matches = _join_matching_rules(labelled, scratch.keep(indexed))
        metrics = (count_if("blocked") / count("*")).alias("confidence"), count_if(
            "blocked"
        ).alias("support")
        scored = (
            matches.groupBy("rule", "index_token")
            .agg(*metrics)
            .filter(col("support") >= min_count)
        )
        rules = scratch.keep(scored.filter(col("confidence") >= mining.min_confidence))
        supersets = _join_matching_rules(
            rules.select(col("rule").alias("tokens")), rules
        ).filter("size(tokens) > size(rule)")
        return checkpoint(
            rules.withColumnRenamed("rule", "tokens").join(
                supersets.select("tokens"), "tokens", "anti"
            )
        )


def learn_rules(
    examples: DataFrame,
    mining: MiningConfig = MiningConfig(),
    validation: ValidationConfig = ValidationConfig(),
    url: str = "url",
    blocked: str = "blocked",
) -> DataFrame:
    """Mine rules and return those that pass holdout validation, with ``held_out_pages`` and ``held_out_precision``."""
    is_held_out = validation.holds_out(url)
    rules = mine_rules(
        examples.filter(~is_held_out), mining, url, blocked
    ).withColumnRenamed("tokens", "rule")
    metrics = count("*").alias("held_out_pages"), (
        count_if("blocked") / count("*")
    ).alias("held_out_precision")
    matches_by_rule = _join_matching_rules(
        _prepare_examples(examples.filter(is_held_out), url, blocked), rules
    ).groupBy(*rules.columns)
    is_valid = col("held_out_pages") >= validation.min_pages
    is_valid &= col("held_out_precision") >= validation.min_precision
    return checkpoint(
        matches_by_rule.agg(*metrics)
        .filter(is_valid)
        .withColumnRenamed("rule", "tokens")
    )


def evaluate_rules(
    examples: DataFrame, rules: DataFrame, url: str = "url", blocked: str = "blocked"
) -> DataFrame:
    """Return one row with ``n_examples``, the number matched by any rule, and the overall ``precision`` and ``recall``.

    Examples are deduplicated as in ``mine_rules``. A ratio is null when its denominator is zero.
    """
    return apply_rules(_prepare_examples(examples, url, blocked), rules).selectExpr(
        "count(*) AS n_examples",
        "count(mined_rule) AS n_fitting",
        "try_divide(count(mined_rule) FILTER (WHERE blocked), count(mined_rule)) AS precision",
        "try_divide(count(mined_rule) FILTER (WHERE blocked), count_if(blocked)) AS recall",
    )


def apply_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add the tokens of the highest-confidence matching rule as ``mined_rule``, along with its ``confidence``.

    Validated rules also add ``held_out_precision``. All added columns are null if no rule matches.
    Ties prefer higher support, then the tokens that sort last.
    """
    tokenized = _distinct_urls(pages, url).withColumn("tokens", url_tokens("url"))
    metric_cols = [
        name for name in ("confidence", "held_out_precision") if name in rules.columns
    ]
    best = F.max(struct("confidence", "support", "rule", *metric_cols[1:]))
    matches_by_url = _join_matching_rules(
        tokenized, rules.withColumnRenamed("tokens", "rule")
    ).groupBy("url")
    best_matches = matches_by_url.agg(
        best["rule"].alias("mined_rule"),
        *(best[name].alias(name) for name in metric_cols),
    )
    return with_lookup_columns(pages, sanitize_text(url), checkpoint(best_matches))


def classify_urls(
    pages: DataFrame, entries: DataFrame, rules: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the columns from ``apply_url_list`` and ``apply_rules``, and a final ``verdict``.

    The list's verdict takes precedence, then ``block`` if a mined rule matches, otherwise ``allow``. A null URL, or one
    without ``://``, has an empty host and path and no tokens, and is allowed. URLs are never truncated. Every row is
    classified, existing columns with the same names are overwritten, and empty input yields empty output.
    """
    annotated = apply_rules(apply_url_list(pages, entries, url), rules, url)
    verdict = coalesce(
        "listed_verdict", when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    )
    return annotated.withColumns(
        {"host": url_host(url), "path": url_path(url), "verdict": verdict}
    )


def _mine_long_example_rules(
    examples: DataFrame, min_count: int, min_confidence: float, scratch: ScratchFolder
) -> DataFrame:
    """Mine every minimal ``rule`` contained in a ``long`` blocked example, with counts taken over all examples.

    An itemset is extended only while it is frequent, is not yet a rule, and matches fewer examples than each of its
    subsets. If it matches the same examples as a subset, one token is redundant in any larger rule (Bastide et al., 2000).
    """
    occurrences = examples.groupBy("tokens", "blocked", "long").agg(
        count("*").alias("n")
    )
    occurrences = occurrences.withColumn("rule", array().cast("array<string>"))
    rules = occurrences.select("rule").limit(0)
    frontier = None
    while True:
        occurrences = occurrences.withColumn("token", explode("tokens")).withColumn(
            "rule", array_append("rule", col("token"))
        )
        sums = F.sum("n").alias("n"), F.sum(when(col("blocked"), col("n"))).alias(
            "support"
        )
        counts = occurrences.groupBy("rule").agg(
            *sums, bool_or(col("long") & col("blocked")).alias("wanted")
        )
        counts = counts.filter(col("wanted") & (col("support") >= min_count))
        if frontier is not None:
            subset = explode(
                transform("rule", lambda token: array_remove("rule", token))
            )
            subset_counts = counts.withColumn("part", subset).join(
                frontier.toDF("part", "n_part"), "part"
            )
            n_broader_subsets = count_if(col("n_part") > col("n")).alias("wider")
            counts = (
                subset_counts.groupBy("rule", "n", "support")
                .agg(n_broader_subsets)
                .filter("wider = size(rule)")
            )
        counts = scratch.keep(counts)
        is_rule = col("support") / col("n") >= min_confidence
        rules = rules.union(counts.filter(is_rule).select("rule"))
        frontier = counts.filter(~is_rule).select("rule", "n")
        if frontier.isEmpty():
            return rules
        remaining_tokens = F.filter("tokens", lambda token: token > col("token"))
        occurrences = scratch.keep(
            occurrences.join(frontier, "rule", "semi")
            .withColumn("tokens", remaining_tokens)
            .drop("token")
        )


def _prepare_examples(examples: DataFrame, url: str, blocked: str) -> DataFrame:
    deduplicated = (
        examples.select(
            sanitize_text(url).alias("url"), as_column(blocked).alias("blocked")
        )
        .dropna()
        .distinct()
    )
    return deduplicated.withColumn("tokens", url_tokens("url"))


def _distinct_urls(pages: DataFrame, url: str) -> DataFrame:
    return pages.select(sanitize_text(url).alias("url")).distinct()


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` that is a subset of its ``tokens``, using the rule's rarest token as the join key."""
    exploded = df.withColumn("index_token", explode_outer("tokens"))
    return exploded.join(broadcast_if_small(rules), "index_token").filter(
        size(array_except("rule", "tokens")) == 0
    )
