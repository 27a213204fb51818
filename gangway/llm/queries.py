"""Predefined corpus reports. Each takes a SparkSession and a directory of tables, and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    transform,
    try_element_at,
)

from gangway.llm import spans
from gangway.llm.bpe import encode_and_decode
from gangway.llm.chat_layouts import normalize_turns
from gangway.llm.chat_template import ChatTemplate
from gangway.llm.exact_dedup import find_exact_duplicates
from gangway.llm.fertility import COUNT_COLUMNS, evaluate_quality
from gangway.llm.ftrl import fit_text_classifier
from gangway.llm.lexical_search import rank_documents
from gangway.llm.linking import SimilarityConfig
from gangway.llm.paragraphs import dedup_paragraphs
from gangway.llm.partenum import PartEnum, jaccard_join
from gangway.llm.ppm import fit_language_model
from gangway.llm.rows import literal_table, sanitize_text
from gangway.llm.spaced_seeds import flag_contamination
from gangway.llm.spelling import VariantConfig, group_variants, extract_words
from gangway.llm.suffix_dedup import PASSAGE_BYTES, mark_repeated_spans
from gangway.llm.urls import (
    ALLOW,
    BLOCK,
    evaluate_rules,
    classify_urls,
    learn_rules,
    url_path,
)
from gangway.llm.vocabularies import (
    BYTE_FALLBACK_MODEL_FILE,
    MULTILINGUAL_RANKS_FILE,
    vocabulary_path,
)
from gangway.runtime import repartition_if_needed
from gangway.sources.tables import table_path

# Curated URL allow/block list, as (host, path, verdict).
URL_LIST = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``benchmark`` or ``conversations`` from the ``tables`` directory."""
    return spark.read.parquet(table_path(tables, name))


def tokeniser_fertility(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's word counts, tokenisation metrics for two public vocabularies, and whether it is kept."""
    files = {"piece": BYTE_FALLBACK_MODEL_FILE, "byte": MULTILINGUAL_RANKS_FILE}
    paths = {name: vocabulary_path(file, tokenizers) for name, file in files.items()}
    evaluated = evaluate_quality(_documents(spark, tables), paths)
    leading_cols = ["doc_id", *COUNT_COLUMNS, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols,
        *(name for name in evaluated.columns if name not in (*leading_cols, "lang")),
    )


def paragraph_minhash_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many bytes of each document duplicate paragraphs of an earlier one, and the deduplicated ``text``."""
    return dedup_paragraphs(_documents(spark, tables)).select(
        *_removal_counts(), col("kept_text").alias("text")
    )


def chat_report(
    records: DataFrame, key: str = "conv_id", template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format JSON chat records, then summarise each one by parsing its formatted text and loss mask."""
    formatted = template.format(normalize_turns(records))
    parsed = formatted.select(
        key,
        "layout",
        "problem",
        length("formatted").cast("bigint").alias("formatted_chars"),
        template.parse(col("formatted")).alias("turns"),
        array_join(
            template.trained_texts(col("formatted"), col("loss_spans")), ""
        ).alias("trained"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        key,
        array_size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
        "problem",
    )


def url_association_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page's URL by ``URL_LIST``, falling back to rules mined from labelled pages and validated on a holdout."""
    pages = read_corpus_table(spark, tables, "pages").select("page_id", "url")
    curated_rules = literal_table(spark, URL_LIST, "host", "path", "verdict")
    classified = classify_urls(
        pages, curated_rules, learn_rules(_labelled_pages(spark, tables))
    )
    mined_rule_cols = _array_to_csv("mined_rule"), "confidence", "held_out_precision"
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *mined_rule_cols
    )


def url_rule_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate learned URL rules on a 20% test split of the labelled pages, excluded from both mining and validation."""
    examples = _labelled_pages(spark, tables)
    is_test = crc32(sanitize_text("url")) % 5 == 1
    return evaluate_rules(
        examples.filter(is_test), learn_rules(examples.filter(~is_test))
    )


def spaced_seed_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that overlap a ``benchmark`` item, and report the matched word count and the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    item_count = size("item_ids").cast("bigint").alias("n_items")
    return flagged.select(
        "doc_id",
        "contaminated",
        item_count,
        "most_matched_words",
        _array_to_csv("item_ids"),
    )


def ftrl_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity. One fifth is ``held_out``, with its labels excluded from training."""
    docs = _documents(spark, tables)
    held_out = _fold_id(5) == 0
    model = fit_text_classifier(
        docs, read_corpus_table(spark, tables, "labels").filter(~held_out), "toxic"
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def ppm_language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language. One third is ``held_out``, with its texts and labels excluded from training."""
    docs = _documents(spark, tables)
    held_out = _fold_id(3) == 1
    identified = fit_language_model(docs.filter(~held_out)).identify(docs)
    return identified.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def partenum_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's 3-word shingle count and the minimum id in its connected component at Jaccard >= 0.9."""
    joined = jaccard_join(
        _documents(spark, tables),
        PartEnum(SimilarityConfig(shingle_words=3, threshold=0.9)),
    )
    return joined.members.select("doc_id", "n_shingles", "component_id")


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many bytes of each document fall in a repeated 400-byte substring, and a digest of the remaining bytes.

    A duplicated passage of 50 to 65 words is below that threshold, so the last two columns flag documents that contain
    a repeat of ``PASSAGE_BYTES`` and give the ``text`` with those repeats removed.
    """
    marked = mark_repeated_spans(
        _documents(spark, tables), {"removed_spans": 400, "passages": PASSAGE_BYTES}
    )
    return marked.select(
        *_removal_counts(),
        sha2(
            spans.remove_span_bytes(sanitize_text("text"), col("removed_spans")), 256
        ).alias("kept_sha256"),
        (size("passages") > 0).alias("has_repeated_passage"),
        spans.remove_span_text(sanitize_text("text"), col("passages")).alias("text"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the token ids and decoded bytes."""
    ranks_path = vocabulary_path(MULTILINGUAL_RANKS_FILE, tokenizers)
    return encode_and_decode(_documents(spark, tables), ranks_path).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(_array_to_csv("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def dual_tree_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each ``benchmark`` item."""
    return rank_documents(
        _documents(spark, tables), read_corpus_table(spark, tables, "benchmark"), k=20
    )


def spelling_variants(
    spark: SparkSession, tables: str, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Report each long word in the documents, its number of near matches, and the more frequent form it may be a variant of."""
    return group_variants(
        extract_words(_documents(spark, tables), config.min_length), config
    )


def bloom_exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many documents share each document's whitespace-normalised text, and which of them is kept."""
    return find_exact_duplicates(_documents(spark, tables))


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, tables, "documents"))


def _labelled_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Label a page ``blocked`` if its document is toxic or low quality. The join key is the last number in the URL path."""
    doc_id = try_element_at(
        regexp_extract_all(url_path("url"), lit("[0-9]+"), 0), lit(-1)
    ).try_cast("bigint")
    pages = read_corpus_table(spark, tables, "pages").select(
        "url", doc_id.alias("doc_id")
    )
    labels = read_corpus_table(spark, tables, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    return pages.join(labels, "doc_id")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _array_to_csv(name: str) -> Column:
    return array_join(col(name).cast("array<string>"), ",").alias(name)


def _removal_counts() -> list[Column]:
    return [
        col("doc_id"),
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        spans.total_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
    ]
