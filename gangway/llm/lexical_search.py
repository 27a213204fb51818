"""Exact top-k BM25 retrieval of documents for a set of query items, using integer scores.

Items are processed in blocks of bounded size. For each block, every document is reduced to its term frequencies over
the block's vocabulary and searched within its partition: each task matches its documents against the items with
``gangway.llm.dual_tree`` and emits only its local top k. Document texts and postings are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from gangway.functions.columns import as_column
from gangway.llm.batches import (
    to_list_array,
    flat_map_batches,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    find_run_starts,
    count_unique,
)
from gangway.llm.dual_tree import DocumentTree, ItemTree, Vectors
from gangway.llm.rows import sanitize_text
from gangway.llm.words import Words
from gangway.operators.frames import union_all
from gangway.operators.ordering import Blocks, running_totals
from gangway.runtime import checkpoint
from gangway.scratch import ScratchFolder, scratch_space

# Lookup table of term bytes: ASCII letters and digits, and all non-ASCII bytes.
IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

MAX_BLOCK_BYTES = 4 << 20
# A document batch is split in half until its tree has at most this many leaf cells (documents x distinct terms).
CELLS_PER_TREE = 8 << 20
# A 1-in-N sample of the documents is searched first. Its k-th best scores are every task's initial pruning thresholds.
PILOT_SAMPLE_DIVISOR = 16
# Each item's results are merged in two stages. The first stage merges groups of this many tasks.
FAN_IN = 1024

_RANKING_SORT_KEYS = [
    ("item", "ascending"),
    ("score", "descending"),
    ("id", "ascending"),
]


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent.

    Let ``N`` be the number of documents with terms, ``L`` their total length and ``df`` a term's document frequency.
    A document with ``n`` terms has the length norm ``m = 100 - b + (b * n * N) div L``. For a term with frequency
    ``tf`` in the document, each occurrence of the term in an item adds
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * ((10^9 * tf) div (1000 * tf + k1 * m))`` to the score.
    """

    k1: int = 12
    b: int = 25

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be between 0 and 100")

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        """Return the IDF weight of a term with the given document frequency."""
        return floor(1000 * ln(float(2 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, length_col: str, num_docs: int, total_terms: int) -> Column:
        """Return ``k1 * m`` for the document length in ``length_col``.

        Uses decimal arithmetic because the intermediate product can overflow 64 bits on a very large corpus.
        """
        scaled_length = expr(
            f"(CAST({length_col} AS DECIMAL(12)) * {self.b * num_docs}BD) DIV {total_terms}BD"
        )
        return self.k1 * (100 - self.b + scaled_length)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents that score above 0, as item key, ``rank``, document key and ``score``.

    Terms are runs of the bytes marked in ``IS_TERM_BYTE``, with A-Z lower-cased. Ties are broken by ascending key,
    nulls last. Texts are never truncated, and null or empty texts on either side match nothing. Duplicate documents are
    counted and ranked separately. Duplicate items are deduplicated, but items with the same key and different texts are
    ranked separately. Other columns are ignored, and the result is empty if either input is.

    Each broadcast block of items exceeds ``max_block_bytes`` by at most one item, and costs a full scan of ``docs``.
    """
    if k < 1 or max_block_bytes < 1:
        raise ValueError("k and the size of a block must be positive")
    spark = docs.sparkSession
    rows = docs.select(sanitize_text(text).alias("text"), as_column(key).alias("id"))
    with scratch_space(spark) as scratch:
        assigned = _assign_item_blocks(
            items.select(as_column(item_key), sanitize_text(item_text)),
            max_block_bytes,
            scratch,
        )
        null_cols = lit(None).cast(rows.schema["id"].dataType), lit(None).cast("bigint")
        results = [
            assigned.limit(0)
            .select("item_id", lit(0), *null_cols)
            .toDF("item_id", "rank", "id", "score")
        ]
        for (block,) in assigned.select("block").distinct().collect():
            block_items = (
                assigned.filter(col("block") == block)
                .select("item_id", "text")
                .toArrow()
            )
            with scratch_space(spark) as block_scratch:
                results.append(
                    scratch.keep(
                        _rank_block(rows, block_items, k, scoring, block_scratch)
                    )
                )
        return checkpoint(union_all(results).toDF(item_key, "rank", key, "score"))


def _assign_item_blocks(
    items: DataFrame, max_bytes: int, scratch: ScratchFolder
) -> DataFrame:
    """Deduplicate the items, drop those without terms and assign each a ``block`` number."""
    deduped = (
        items.toDF("item_id", "text")
        .filter(col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))
        .distinct()
    )
    size = octet_length(concat_ws(" ", "item_id", "text"))
    sized = scratch.keep(
        deduped.withColumns({"size": size, "draw": F.hash("item_id", "text")})
    )
    cumulative = running_totals(
        sized, [], ["draw", "item_id", "text"], ["size"], Blocks.fit(sized, "draw")
    )
    return scratch.keep(
        cumulative.selectExpr(
            "item_id", "text", f"(size_so_far - size) DIV {max_bytes} AS block"
        )
    )


def _rank_block(
    rows: DataFrame, items: pa.Table, k: int, scoring: Bm25, scratch: ScratchFolder
) -> DataFrame:
    """Rank the documents for one block of items, returning ``item_id``, ``rank``, ``id`` and ``score``."""
    spark = rows.sparkSession
    terms = _tokenise(items["text"].combine_chunks())
    doc_vectors = scratch.keep(_count_document_terms(rows, terms.vocabulary))
    num_docs, total_terms = doc_vectors.agg(
        count_if(col("n") > 0), coalesce(F.sum("n"), lit(0))
    ).first()
    doc_freqs = (
        doc_vectors.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = doc_freqs.select(
        "term", scoring.weight(col("count"), num_docs).alias("weight")
    ).toArrow()
    weights = np.zeros(len(terms.vocabulary), np.int64)
    weights[idf["term"].to_numpy()] = idf["weight"].to_numpy()

    queries = _build_count_vectors(terms, terms.ids)
    rarity = np.where(weights > 0, weights, weights.max() + 1)
    order = queries.clustered(rarity)
    searcher = _BlockSearcher(
        ItemTree(
            replace(queries, values=queries.values * weights[queries.terms]).take(order)
        ),
        rarity,
        k,
    )
    candidates = doc_vectors.filter("size(terms) > 0").withColumn(
        "damping", scoring.damping("n", num_docs, total_terms or 1)
    )
    is_pilot = pmod(xxhash64("id", "n"), lit(PILOT_SAMPLE_DIVISOR)) == 0
    thresholds = np.ones(len(order), np.int64)
    pilot_hits = scratch.keep(searcher.best(candidates.filter(is_pilot), thresholds))
    kth_scores = pilot_hits.filter(col("rank") == k).select("item", "score").toArrow()
    pilot_thresholds = thresholds.copy()
    pilot_thresholds[kth_scores["item"].to_numpy()] = kth_scores["score"].to_numpy()
    top_hits = _top_k(
        pilot_hits.union(searcher.best(candidates.filter(~is_pilot), pilot_thresholds)),
        k,
        "item",
    )
    item_ids = spark.createDataFrame(
        pa.table(
            {"item": np.arange(len(order)), "item_id": items["item_id"].take(order)}
        )
    )
    return top_hits.join(broadcast(item_ids), "item").select(
        "item_id", "rank", "id", "score"
    )


def _tokenise(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), IS_TERM_BYTE)


def _build_count_vectors(words: Words, term_ids: np.ndarray) -> Vectors:
    """Build a term frequency vector per text, given a term ID per word. Words with a negative ID are skipped."""
    entries, counts = count_unique(
        (sizes_to_segment_ids(words.counts) << 32 | term_ids)[term_ids >= 0]
    )
    return Vectors(
        entries & 0xFFFFFFFF,
        counts,
        np.searchsorted(entries, np.arange(len(words.offsets)) << 32),
    )


def _count_document_terms(rows: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``id``, total term count ``n``, and in-vocabulary ``terms`` with their ``counts``."""

    def count_terms(texts: pa.Array, ids: pa.Array) -> list:
        words = _tokenise(texts)
        tf = _build_count_vectors(
            words,
            pc.index_in(words.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids],
        )
        return [
            ids,
            words.counts,
            to_list_array(tf.terms, tf.offsets),
            to_list_array(tf.values, tf.offsets),
        ]

    id_type = rows.schema["id"].dataType.simpleString()
    return flat_map_batches(
        rows,
        f"id {id_type}, n bigint, terms array<int>, counts array<int>",
        count_terms,
    )


def _top_k(hits: DataFrame, k: int, *by: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*by).orderBy(desc("score"), asc_nulls_last("id"))
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


@dataclass(frozen=True)
class _BlockSearcher:
    """Top-k search for one block of items, which are indexed in tree order."""

    items: ItemTree
    rarity: np.ndarray
    k: int

    def best(self, vectors: DataFrame, thresholds: np.ndarray) -> DataFrame:
        """Return ``item``, ``id``, ``score`` and ``rank`` of the top documents that meet each item's threshold."""
        schema = f"item bigint, id {vectors.schema['id'].dataType.simpleString()}, score bigint"
        hits = vectors.mapInArrow(
            lambda batches: self._in_task(batches, thresholds.copy()), schema
        )
        partial_top_k = _top_k(
            hits.withColumn("branch", floor(spark_partition_id() / FAN_IN)),
            self.k,
            "item",
            "branch",
        )
        return _top_k(partial_top_k.select(*hits.columns), self.k, "item")

    def _in_task(
        self, batches: Iterator[pa.RecordBatch], thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Search one partition, keeping at most ``k`` hits per item and raising its threshold to the k-th score."""
        top_hits = []
        for batch in batches:
            for chunk in self._parts(
                batch.take(_batch_to_vectors(batch).clustered(self.rarity))
            ):
                if hits := self._hits(chunk, thresholds):
                    merged = pa.concat_batches([*top_hits, hits]).sort_by(
                        _RANKING_SORT_KEYS
                    )
                    item = merged["item"].to_numpy()
                    rank = 1 + ranges(
                        0, np.diff(find_run_starts(item), append=len(item))
                    )
                    thresholds[item[rank == self.k]] = merged["score"].to_numpy()[
                        rank == self.k
                    ]
                    top_hits = [merged.filter(rank <= self.k)]
        yield from top_hits

    def _parts(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        num_distinct_terms = np.count_nonzero(
            np.bincount(batch["terms"].flatten().to_numpy())
        )
        if len(batch) == 1 or len(batch) * num_distinct_terms <= CELLS_PER_TREE:
            yield batch
        else:
            yield from self._parts(batch[: len(batch) // 2])
            yield from self._parts(batch[len(batch) // 2 :])

    def _hits(
        self, batch: pa.RecordBatch, thresholds: np.ndarray
    ) -> pa.RecordBatch | None:
        counts = _batch_to_vectors(batch)
        id_ranks = pc.rank(batch["id"]).to_numpy()
        hits = []
        tf = counts.values.astype(np.int64)
        impacts = (
            10**9
            * tf
            // (1000 * tf + np.repeat(batch["damping"].to_numpy(), counts.sizes))
        )
        tree = DocumentTree(
            replace(counts, values=impacts.astype(np.int32)), len(self.rarity)
        )
        for item, rows, scores in self.items.search(tree, thresholds):
            top_indices = np.lexsort((id_ranks[rows], -scores))[: self.k]
            hits.append(
                (
                    np.full(len(top_indices), item),
                    rows[top_indices],
                    scores[top_indices],
                )
            )
        if not hits:
            return None
        item, rows, scores = map(np.concatenate, zip(*hits))
        return pa.record_batch(
            {"item": item, "id": batch["id"].take(rows), "score": scores}
        )


def _batch_to_vectors(batch: pa.RecordBatch) -> Vectors:
    terms, counts = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
    return Vectors(
        terms, counts, sizes_to_offsets(batch["terms"].value_lengths().to_numpy())
    )
