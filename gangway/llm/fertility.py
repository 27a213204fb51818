"""Quality filtering based on how well public vocabularies tokenise a text.

Low-quality text splits into unusually short or long tokens, triggers byte fallback, or repeats a few tokens. Typical
values depend on the language, so bounds for each metric are fitted on the corpus, per language and per script.
"""

from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    log2,
    map_from_entries,
    size,
    struct,
    when,
)

from gangway.functions.columns import as_column
from gangway.llm.batches import (
    Kernel,
    to_python_list,
    flatten_text_bytes,
    sizes_to_segment_ids,
    ranges,
    count_unique,
    with_kernel_columns,
)
from gangway.llm.bpe import make_encoder_factory
from gangway.llm.rows import sanitize_text, unique_column_name, with_lookup_columns
from gangway.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary
from gangway.llm.words import Words, combine_hashes, hash_ngrams
from gangway.operators.lookup import broadcast_if_small
from gangway.runtime import checkpoint

SYMBOLS = "#*$%&|<>"
# Unicode script names. A text with no letters from these scripts is labelled "other".
SCRIPTS = tuple(
    "Latin Cyrillic Greek Arabic Hebrew Devanagari Thai Hangul Hiragana Katakana Han".split()
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Metric name -> (has a lower bound, has an upper bound, minimum margin beyond the quartiles).
QUALITY_METRICS = {
    "chars_per_token": (True, True, 0.3),
    "byte_fallback_share": (False, True, 0.05),
    "token_entropy": (True, False, 1.0),
}
# Short texts have inherently low entropy, so the entropy check passes at this fraction of the maximum for the length.
SUFFICIENT_ENTROPY = 0.75
HISTOGRAM_BINS_PER_UNIT = 200

MAX_CACHED_WORDS = 500_000
# Rank-based merging can take quadratic time, so longer words use the backtracking encoder, which gives the same ids.
LONG_WORD_LENGTH = 1000
_MAX_SCRIPT_CODE_POINT = 0x33FFF


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for the base rules and the fitted bounds.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    in repeated trigrams. Bounds extend ``fence`` interquartile ranges beyond the quartiles, and are only fitted for
    groups with at least ``min_documents`` texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_documents: int = 20


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, str | Path],
    rule: QualityRule = QualityRule(),
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return each row's key, language, ``compute_text_metrics`` columns and quality flags, with bounds fit on ``docs``.

    A null text is treated as empty and fails the base rules. Null or rare languages fall back to the bounds for the
    script. Every row is measured and counted, including duplicate rows and duplicate or null keys. Bounds are
    inclusive, and texts and words are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    input_df = docs.select(*map(as_column, (key, language, text)))
    metrics_df = checkpoint(
        compute_text_metrics(input_df, vocabularies, text).drop(text)
    )
    names = list(vocabularies)
    return apply_quality_bounds(
        metrics_df,
        fit_quality_bounds(metrics_df, names, rule, language),
        names,
        rule,
        language,
    )


def compute_text_metrics(
    docs: DataFrame, vocabularies: Mapping[str, str | Path], text: str = "text"
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, the dominant ``script``, and per-vocabulary ``NAME_n_tokens`` and ``QUALITY_METRICS``.

    Words are split on ASCII whitespace. Each is tokenised with a leading space, so formatting does not affect the
    result. A vocabulary is a SentencePiece ``.model`` or a ``.tiktoken`` file; in the latter, tokens that are not valid
    UTF-8 count as byte fallback. Entropy is in bits. The metrics are null for texts with no words.
    """
    vocab_files = [
        (Path(path).suffix, read_vocabulary(path)) for path in vocabularies.values()
    ]
    char_classes = _build_character_classes()
    schema_fields = [*(f"{name} bigint" for name in COUNT_COLUMNS), "script string"]
    for name in vocabularies:
        schema_fields += [
            f"{name}_n_tokens bigint",
            *(f"{name}_{metric} double" for metric in QUALITY_METRICS),
        ]

    def make_kernel() -> Kernel:
        tokenisers = [_WordTokeniser(*vocab_file) for vocab_file in vocab_files]

        def compute_batch_metrics(texts: pa.Array) -> list:
            words = Words.split(texts)
            chars, symbols, script = _count_characters(texts, char_classes)
            counts = [
                words.counts,
                chars,
                symbols,
                _count_duplicate_lines(texts),
                _count_repeated_words(words),
                script,
            ]
            distinct_words = to_python_list(words.vocabulary)
            return counts + [
                values
                for tokeniser in tokenisers
                for values in tokeniser.measure(words, distinct_words)
            ]

        return compute_batch_metrics

    return with_kernel_columns(
        docs, [sanitize_text(text)], ", ".join(schema_fields), make_kernel
    )


def fit_quality_bounds(
    metrics_df: DataFrame,
    vocabularies: Sequence[str],
    rule: QualityRule = QualityRule(),
    language: str = "lang",
) -> DataFrame:
    """Fit ``low`` and ``high`` bounds per ``group`` and ``measure`` on texts with words. An unbounded side is null.

    Quartiles come from a histogram with a bin width of 0.005, so large languages do not cause task skew.
    """
    metric_structs = [
        struct(
            lit(f"{name}_{metric}").alias("measure"),
            F.round(col(f"{name}_{metric}") * HISTOGRAM_BINS_PER_UNIT).alias("step"),
            *(
                lit(value).alias(setting)
                for setting, value in zip(("floor", "ceiling", "room"), settings)
            ),
        )
        for name in vocabularies
        for metric, settings in QUALITY_METRICS.items()
    ]
    binned_df = metrics_df.select(
        F.array(*_group_keys(language)).alias("groups"),
        inline(F.array(*metric_structs)),
    )
    group_cols = ["group", "measure", "floor", "ceiling", "room"]
    histogram = (
        binned_df.withColumn("group", explode("groups"))
        .dropna()
        .groupBy(*group_cols, "step")
        .count()
    )
    window = Window.partitionBy(*group_cols)
    cdf = histogram.withColumn(
        "share",
        F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window),
    )
    q1, q3 = (
        F.min(when(col("share") >= quantile, col("step"))) / HISTOGRAM_BINS_PER_UNIT
        for quantile in (0.25, 0.75)
    )
    margin = greatest(rule.fence * (q3 - q1), col("room"))
    low = when(col("floor"), q1 - margin)
    high = when(col("ceiling"), q3 + margin)
    bounds_df = cdf.groupBy(*group_cols).agg(
        low.alias("low"), high.alias("high"), F.sum("count").alias("n_documents")
    )
    return bounds_df.filter(col("n_documents") >= rule.min_documents).select(
        "group", "measure", "low", "high"
    )


def apply_quality_bounds(
    metrics_df: DataFrame,
    bounds_df: DataFrame,
    vocabularies: Sequence[str],
    rule: QualityRule = QualityRule(),
    language: str = "lang",
) -> DataFrame:
    """Add ``base_failed``, ``outside_bands`` (the out-of-bounds metrics) and ``kept`` (true if both checks pass)."""
    bounds_map = map_from_entries(
        collect_list(struct("measure", struct("low", "high")))
    )
    bounds_by_group = broadcast_if_small(bounds_df.groupBy("group").agg(bounds_map))
    joined_df = metrics_df
    bounds_cols = [unique_column_name(), unique_column_name()]
    for group_key, name in zip(_group_keys(language), bounds_cols):
        joined_df = with_lookup_columns(
            joined_df, group_key, bounds_by_group.toDF("group", name)
        )

    def flag_outlier(vocabulary: str, metric: str) -> Column:
        name = f"{vocabulary}_{metric}"
        value = col(name)
        bounds = coalesce(*bounds_cols)[name]
        is_outlier = (value < bounds["low"]) | (value > bounds["high"])
        if metric == "token_entropy":
            is_outlier &= value < SUFFICIENT_ENTROPY * log2(f"{vocabulary}_n_tokens")
        return when(is_outlier, name)

    word_count = col("n_words")
    base_failed = (word_count < rule.min_words) | (
        100 * col("n_repeat_words") > rule.max_repeat_percent * word_count
    )
    outliers = array_compact(
        F.array(
            *(
                flag_outlier(name, metric)
                for name in vocabularies
                for metric in QUALITY_METRICS
            )
        )
    )
    result_cols = {
        "base_failed": base_failed,
        "outside_bands": outliers,
        "kept": ~base_failed & (size(outliers) == 0),
    }
    return joined_df.withColumns(result_cols).drop(*bounds_cols)


def _group_keys(language: str) -> list[Column]:
    return [
        concat(lit("language "), as_column(language)),
        concat(lit("script "), "script"),
    ]


class _WordTokeniser:
    """A per-task tokeniser for one vocabulary that caches the token ids of each distinct word."""

    def __init__(self, suffix: str, content: bytes) -> None:
        if suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._encode = self._encode_long = lambda words: model.encode(
                words, num_threads=1
            )
            self._is_fallback = np.array(
                [model.is_byte(i) or model.is_unknown(i) for i in range(len(model))]
            )
        else:
            ranks = parse_ranks(content)
            model = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._encode = lambda words: [
                model.encode_ordinary(" " + word) for word in words
            ]
            get_backtracking_encoder = cache(
                lambda: make_encoder_factory(content, SPLIT_PATTERN)()
            )
            self._encode_long = lambda words: get_backtracking_encoder()(
                pa.array([" " + word for word in words])
            )[0].to_pylist()
            self._is_fallback = np.zeros(max(ranks.values()) + 1, bool)
            for token, rank in ranks.items():
                self._is_fallback[rank] = (
                    token.decode(errors="ignore").encode() != token
                )
        self._known: dict[str, bytes] = {}

    def measure(self, words: Words, distinct_words: list[str]) -> list:
        """Return the token count and ``QUALITY_METRICS`` of each text."""
        data, offsets = flatten_text_bytes(
            pa.array(self._packed_ids(distinct_words), pa.large_binary()).take(
                words.ids
            )
        )
        tokens = data.view(np.intc)
        num_texts = len(words.counts)
        token_counts = np.diff(offsets[words.offsets]) // tokens.itemsize
        text_token_pairs, pair_counts = count_unique(
            sizes_to_segment_ids(token_counts) << 32 | tokens
        )
        text_ids = text_token_pairs >> 32
        token_probs = pair_counts / token_counts[text_token_pairs >> 32]
        word_lengths = np.fromiter(map(len, distinct_words), np.int64)[words.ids]
        metrics = (
            np.bincount(sizes_to_segment_ids(words.counts), word_lengths, num_texts)
            / np.maximum(token_counts, 1),
            np.bincount(
                text_ids,
                token_probs * self._is_fallback[text_token_pairs & 0xFFFFFFFF],
                num_texts,
            ),
            np.bincount(text_ids, -token_probs * np.log2(token_probs), num_texts),
        )
        return [
            token_counts,
            *(pa.array(values, mask=token_counts == 0) for values in metrics),
        ]

    def _packed_ids(self, distinct_words: list[str]) -> list[bytes]:
        token_cache = self._known
        if len(token_cache) > MAX_CACHED_WORDS:
            token_cache.clear()
        uncached = [
            word
            for word in distinct_words
            if word not in token_cache and len(word) <= LONG_WORD_LENGTH
        ]
        token_cache.update(
            zip(uncached, _pack_token_ids(self._encode(uncached)) if uncached else [])
        )
        return [
            (
                token_cache[word]
                if word in token_cache
                else _pack_token_ids(self._encode_long([word]))[0]
            )
            for word in distinct_words
        ]


def _pack_token_ids(encoded: list[list[int]]) -> list[bytes]:
    return [array("i", ids).tobytes() for ids in encoded]


def _build_character_classes() -> np.ndarray:
    """Build a code point lookup table: 1 for whitespace, 2 for symbols, 3 and up for each script, and 0 otherwise."""
    all_chars = "".join(map(chr, range(_MAX_SCRIPT_CODE_POINT + 1)))
    patterns = [
        r"[\x20\x09-\x0D]",
        f"[{regex.escape(SYMBOLS)}]",
        *(rf"\p{{Script={name}}}" for name in SCRIPTS),
    ]
    char_classes = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            char_classes[match.start() : match.end()] = class_id
    return char_classes


def _count_characters(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's non-whitespace character count, symbol count and dominant script."""
    code_points = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
        for text in to_python_list(texts)
    )
    counts = np.array(
        [
            np.bincount(
                char_classes.take(codes, mode="clip"), minlength=3 + len(SCRIPTS)
            )
            for codes in code_points
        ]
    )
    script = np.where(
        counts[:, 3:].any(axis=1),
        np.array(SCRIPTS)[counts[:, 3:].argmax(axis=1)],
        "other",
    )
    return counts.sum(axis=1) - counts[:, 1], counts[:, 2], script


def _count_duplicate_lines(texts: pa.Array) -> list[int]:
    non_blank_lines = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in to_python_list(texts.cast(pa.large_binary()))
    )
    return [len(lines) - len(set(lines)) for lines in non_blank_lines]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    text_ids = sizes_to_segment_ids(words.counts)
    starts = ranges(words.offsets[:-1], np.maximum(words.counts - 2, 0))
    trigram_hashes = hash_ngrams(
        combine_hashes(text_ids.view(np.uint64), words.ids.astype(np.uint64)), 3
    )[starts]
    order = np.argsort(trigram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[order[np.append(duplicate_indices, duplicate_indices + 1)]][:, None]
        + np.arange(3)
    ] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.counts))
