"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with counts. A byte is encoded in the longest context in which it was observed.
Each longer context adds an escape cost, weighted by its number of distinct bytes (method C), and those bytes are then
excluded. The counts are static, so a text's code length is exact and independent of other texts. The language with the
shortest code length is predicted.

The trees may be far too large for one task. The most frequent nodes, which cover nearly all bytes, are sent to every
task. The rest are sharded across tasks, and each text queries the shards only for its rare nodes. Texts are therefore
read once and never shuffled, regardless of model size, and no frequent context can become a hot key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    unhex,
)

from gangway.functions.columns import as_column, name_at, string_array_literal
from gangway.llm.batches import (
    to_list_array,
    flat_map_batches,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    find_run_starts,
    count_unique,
    with_kernel_columns,
)
from gangway.llm.context_costs import ContextCosts, encode_byte_ngrams, get_context_keys
from gangway.llm.rows import sanitize_text, with_lookup_columns
from gangway.runtime import checkpoint, collect_at_most
from gangway.scratch import scratch_space

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 2000
MAX_ORDER = 6
# Shards are replicated so that each task handles about this many key lookups and returned sums.
WORK_PER_TASK = 1_000_000

_ROOT_KEY = 1
# Keys are reduced modulo this prime before being assigned to a shard.
_HASH_MULTIPLIER = 1_000_003


@dataclass(frozen=True)
class LanguageModel:
    """PPM context trees for ``languages``, which are sorted alphabetically.

    ``common`` is sent to every task. ``rare`` holds the remaining entries, split into ``shards`` shards; often there
    are none.
    """

    order: int
    languages: Sequence[str]
    common: ContextCosts
    rare: DataFrame | None = None
    shards: int = 0

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language. Requires an unsharded model."""
        if self.shards:
            raise ValueError("a sharded model scores only tables")
        return self.common.totals(*self._look_up(texts)[1:])

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability under a uniform prior as ``score``, and ``bits_per_byte`` to ``docs``.

        A text that is null or has no letters gets ``und``, a score of 0 and null bits, as does every text if the model
        is empty. Texts are scored in full, regardless of length, and ties are broken alphabetically. Rows are scored
        independently, existing columns with the output names are replaced, and empty input produces an empty DataFrame.
        """
        if self.shards:
            identified = with_lookup_columns(
                docs,
                _md5_digest(sanitize_text(text)),
                self._identify_with_shards(docs, sanitize_text(text)),
            )
            return identified.fillna({"lang_pred": UNDETERMINED_LANGUAGE, "score": 0.0})
        schema = "lang_pred string, score double, bits_per_byte double"
        return with_kernel_columns(
            docs, [sanitize_text(text)], schema, lambda: self._identify
        )

    def _identify(self, texts: pa.Array) -> list:
        if not self.languages:
            return [
                [UNDETERMINED_LANGUAGE] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            ]
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = _has_letter(texts)
        return [
            np.where(
                has_letter,
                np.array(self.languages, object)[bits.argmin(axis=1)],
                UNDETERMINED_LANGUAGE,
            ),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        ]

    def _identify_with_shards(self, docs: DataFrame, text: Column) -> DataFrame:
        """Return predictions keyed by ``digest`` for texts that contain a letter. Decimals make the sums order-independent."""
        schema = "digest binary, size int, bits array<double>, requests array<struct<shard: int, keys: array<bigint>>>"
        with scratch_space(docs.sparkSession) as scratch:
            texts = docs.select(text.alias("text"), _md5_digest(text).alias("digest"))
            partial_scores = flat_map_batches(
                texts, schema, replace(self, rare=None)._ask
            )
            partial_scores = scratch.keep(
                partial_scores.withColumn("row", monotonically_increasing_id())
            )
            contributions = partial_scores.select("row", "bits").union(
                self._answers(partial_scores)
            )
            entries = contributions.select(
                "row", posexplode("bits").alias("language", "bits")
            )
            total_bits = (
                F.sum(col("bits").cast("decimal(28, 12)")).cast("double").alias("bits")
            )
            lengths = entries.groupBy("row", "language").agg(total_bits).groupBy("row")
            ranked = lengths.agg(
                sort_array(collect_list(struct("bits", "language"))).alias("lengths")
            )
            best = col("lengths")[0]
            normalizer = aggregate(
                "lengths",
                lit(0.0),
                lambda acc, x: acc + F.pow(2, best["bits"] - x["bits"]),
            )
            results = {
                "lang_pred": name_at(self.languages, best["language"]),
                "score": 1 / normalizer,
                "bits_per_byte": best["bits"] / col("size"),
            }
            distinct_texts = partial_scores.groupBy("digest", "size").agg(
                F.min("row").alias("row")
            )
            return checkpoint(
                distinct_texts.join(ranked, "row")
                .withColumns(results)
                .select("digest", *results)
            )

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams' keys, their positions in ``common``, each byte's n-gram index, and the text offsets."""
        ngrams, offsets = encode_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        keys = get_context_keys(encoded.dictionary.to_numpy(), self.order)
        return (
            keys,
            self.common.find(keys),
            encoded.indices.to_numpy().astype(np.intp),
            offsets,
        )

    def _ask(self, texts: pa.Array, digests: pa.Array) -> list:
        """Score each text against the common keys, and build per-shard lookup requests for its remaining keys."""
        texts, digests = (
            column.filter(_has_letter(texts)) for column in (texts, digests)
        )
        keys, positions, ngram_indices, offsets = self._look_up(texts)
        bits = self.common.totals(positions, ngram_indices, offsets)
        is_rare = positions.T == self.common.unknown
        rare_counts = is_rare.sum(axis=1)
        unresolved_ngrams = ngram_indices[
            unresolved_bytes := np.flatnonzero(rare_counts.astype(bool)[ngram_indices])
        ]
        rare_keys = keys.T[is_rare][
            ranges(
                sizes_to_offsets(rare_counts)[unresolved_ngrams],
                rare_counts[unresolved_ngrams],
            )
        ]
        text_index = np.repeat(
            np.searchsorted(offsets, unresolved_bytes, "right") - 1,
            rare_counts[unresolved_ngrams],
        )
        sort_order = np.argsort(
            request_ids := text_index * self.shards
            + rare_keys % _HASH_MULTIPLIER % self.shards,
            kind="stable",
        )
        text_index, shard = np.divmod(
            request_ids[
                sort_order[run_starts := find_run_starts(request_ids[sort_order])]
            ],
            self.shards,
        )
        fields = shard.astype(np.int32), to_list_array(
            rare_keys[sort_order], np.append(run_starts, len(rare_keys))
        )
        requests = pa.StructArray.from_arrays(fields, ["shard", "keys"])
        row_indices = np.arange(len(offsets))
        list_columns = to_list_array(
            bits.ravel(), row_indices * len(self.languages)
        ), to_list_array(requests, np.searchsorted(text_index, row_indices))
        return [digests, np.diff(offsets), *list_columns]

    def _answers(self, partial_scores: DataFrame) -> DataFrame:
        """Resolve each lookup request against its shard and return its ``row`` and ``bits``."""
        num_languages = len(self.languages)
        requests = partial_scores.select("row", inline("requests"))
        total_work = requests.agg(F.sum(F.size("keys") + num_languages)).first()[0] or 1
        num_replicas = math.ceil(total_work / self.shards / WORK_PER_TASK)

        def score_requests(shard_requests: pa.Table, entries: pa.Table) -> pa.Table:
            costs = ContextCosts.of(entries, num_languages)
            keys = pc.list_flatten(shard_requests["keys"]).to_numpy()
            offsets = sizes_to_offsets(
                pc.list_value_length(shard_requests["keys"]).to_numpy()
            )
            bits = costs.totals(costs.find(keys[None]), np.arange(len(keys)), offsets)
            return pa.table(
                {
                    "row": shard_requests["row"],
                    "bits": to_list_array(
                        bits.ravel(), np.arange(len(offsets)) * num_languages
                    ),
                }
            )

        shard = (pmod("key", lit(_HASH_MULTIPLIER)) % self.shards).cast("int")
        replicated_entries = self.rare.withColumns(
            {"shard": shard, "copy": explode(sequence(lit(0), lit(num_replicas - 1)))}
        )
        salted_requests = requests.withColumn(
            "copy", pmod(F.hash("row"), lit(num_replicas))
        ).groupBy("shard", "copy")
        return salted_requests.cogroup(
            replicated_entries.groupBy("shard", "copy")
        ).applyInArrow(score_requests, "row bigint, bits array<double>")


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    max_nodes: int = 2_000_000,
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit a PPM model by counting contexts of up to ``order`` bytes. Rows with a null language or no text are ignored.

    At most ``max_nodes`` entries are sent to every task, and each shard holds about as many. This limit never affects
    the results. Duplicate rows are counted once per occurrence.
    """
    if not 0 <= order <= MAX_ORDER or max_nodes < 1:
        raise ValueError(
            f"the order must be between 0 and {MAX_ORDER}, and a task must hold at least one node"
        )
    examples = docs.select(
        sanitize_text(text).alias("text"),
        as_column(language).cast("string").alias("language"),
    ).dropna()

    def count_ngrams(texts: pa.Array, languages: pa.Array) -> list:
        names = languages.unique()
        ngrams, counts = zip(
            *(
                count_unique(
                    encode_byte_ngrams(texts.filter(pc.equal(languages, name)), order)[
                        0
                    ]
                )
                for name in names
            )
        )
        return [
            names.take(sizes_to_segment_ids(list(map(len, ngrams)))),
            np.concatenate(ngrams),
            np.concatenate(counts),
        ]

    ngram_counts = (
        flat_map_batches(
            examples, "language string, gram bigint, n bigint", count_ngrams
        )
        .groupBy("language", "gram")
        .sum("n")
    )
    sentinel_bits = (1 << 8 * length for length in range(1, order + 2))
    suffixes = array(
        *(col("gram") % sentinel_bit + sentinel_bit for sentinel_bit in sentinel_bits)
    )
    nodes = (
        ngram_counts.withColumn("node", explode(suffixes))
        .groupBy("language", "node")
        .agg(F.sum("sum(n)").alias("n"))
    )
    with scratch_space(docs.sparkSession) as scratch:
        costs = scratch.keep(_compute_bit_costs(scratch.keep(nodes)))
        language_rows = collect_at_most(
            costs.select("language").distinct(),
            MAX_LANGUAGES,
            f"over {MAX_LANGUAGES} languages",
        )
        names = sorted(row.language for row in language_rows)
        # The window and the collect are bounded: a key has at most one entry per language, and there are under 1,024 tiers.
        tier = floor(16 * log2(F.sum("n").over(Window.partitionBy("key")))).alias(
            "tier"
        )
        language_index = (
            (array_position(string_array_literal(names), col("language")) - 1)
            .cast("short")
            .alias("language")
        )
        entries = scratch.keep(costs.select(language_index, "key", "bits", tier))
        tier_counts = sorted(entries.groupBy("tier").count().collect(), reverse=True)
        rare_tiers = [
            row
            for row, running_total in zip(
                tier_counts, accumulate(size for _, size in tier_counts)
            )
            if running_total > max_nodes
        ]
        is_rare = col("tier") <= (rare_tiers[0].tier if rare_tiers else -1)
        common = ContextCosts.of(
            entries.filter(~is_rare).drop("tier").toArrow(), len(names)
        )
        rare = checkpoint(entries.filter(is_rare).drop("tier")) if rare_tiers else None
    return LanguageModel(
        order,
        names,
        common,
        rare,
        math.ceil(sum(size for _, size in rare_tiers) / max_nodes),
    )


def _compute_bit_costs(nodes: DataFrame) -> DataFrame:
    """Return the additive code length terms (``bits``) and their approximate frequency (``n``) per ``language`` and ``key``.

    A byte's base cost is the escape cost of all its known contexts, down to 8 bits below the root. Each known node then
    subtracts the escape cost and the lower-order node's cost, and adds its own. Decimals make the sums order-independent.
    """

    def get_backoff_key(name: str) -> Column:
        sentinel_bit = expr(f"shiftleft(1L, greatest(length(bin({name})) - 9, 0))")
        return col(name) % sentinel_bit + sentinel_bit

    nodes = nodes.withColumns(
        {"context": shiftright("node", 8), "shorter": get_backoff_key("node")}
    )
    nodes = nodes.join(
        nodes.selectExpr("language", "node AS shorter", "n AS next_n"),
        ["language", "shorter"],
        "left",
    )
    aggregates = (
        count("*").alias("kinds"),
        F.sum(col("n") + 1).alias("mass"),
        F.sum("next_n").alias("excluded"),
    )
    contexts = (
        nodes.groupBy("language", "context")
        .agg(*aggregates)
        .withColumn("next", get_backoff_key("context"))
    )
    backoff_masses = contexts.selectExpr(
        "language", "context AS next", "mass AS next_mass"
    )
    exclusion_gain = f"if(context = {_ROOT_KEY}, -log2(256 - kinds), log2(next_mass / (next_mass - excluded)))"
    contexts = contexts.join(backoff_masses, ["language", "next"]).withColumn(
        "toll", expr(f"log2(mass / kinds) - {exclusion_gain}")
    )
    cost_delta = expr(
        "log2(mass / n) - toll - coalesce(log2(next_mass / next_n), 0)"
    ).alias("bits")
    node_costs = nodes.join(contexts, ["language", "context"]).select(
        "language", col("node").alias("key"), cost_delta, "n"
    )
    return node_costs.union(
        contexts.select("language", -col("context"), "toll", "mass")
    )


def _md5_digest(text: Column) -> Column:
    return unhex(md5(text))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
