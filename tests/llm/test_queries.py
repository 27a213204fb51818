"""Test the built-in corpus queries on generated tables against SQL, brute-force results and held-out labels."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import pandas as pd
import tiktoken

from gangway.llm import queries, queries_sql, vocabularies
from gangway.llm.fertility import COUNT_COLUMNS
from gangway.llm.spelling import VariantConfig
from tests.brute_force import roc_auc
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_rows


def read(tables_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{table_name}.parquet")


def test_word_counts_match_sql(spark, small_tables):
    counts_df = queries.tokeniser_fertility(spark, small_tables).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(counts_df, small_tables, queries_sql.WORD_COUNTS_SQL)


def test_url_list_verdicts_match_sql(spark, medium_tables):
    classified_df = queries.url_association_rules(spark, medium_tables).checkpoint()
    list_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(list_verdicts_df, medium_tables, queries_sql.LISTED_URLS_SQL)
    assert classified_df.where(
        "rule IS NULL AND verdict != if(mined_rule IS NULL, 'allow', 'block')"
    ).isEmpty()


def test_shingle_components_match_sql(spark, small_tables):
    assert_matches_sql(
        queries.partenum_jaccard_join(spark, small_tables),
        small_tables,
        queries_sql.SHINGLE_COMPONENTS_SQL,
    )


def test_suffix_array_dedup_matches_brute_force(spark, small_tables):
    docs = read(small_tables, "documents")
    expected = []
    spans_per_length = (
        brute_force.repeated_spans(list(docs.text), length) for length in (400, 200)
    )
    for key, text, spans, passages in zip(docs.doc_id, docs.text, *spans_per_length):
        n_bytes = len(text.encode())
        deduped_bytes = b"".join(brute_force.gaps(text, spans))
        remaining_text = "".join(
            gap.decode(errors="ignore") for gap in brute_force.gaps(text, passages)
        )
        expected.append(
            (
                key,
                n_bytes,
                n_bytes - len(deduped_bytes),
                len(spans),
                sha256(deduped_bytes).hexdigest(),
                bool(passages),
                remaining_text,
            )
        )
    assert_rows(queries.suffix_array_dedup(spark, small_tables), expected)


def test_removes_duplicate_paragraphs_from_later_documents(spark, medium_tables):
    result = (
        queries.paragraph_minhash_dedup(spark, medium_tables)
        .withColumnRenamed("text", "kept")
        .toPandas()
    )
    docs = read(medium_tables, "documents").merge(result).sort_values("doc_id")
    assert (
        docs.kept.str.encode("utf-8").map(len) == docs.n_bytes - docs.n_removed
    ).all()
    duplicates = docs[docs.text.duplicated() & (docs.n_bytes > 1000)]
    assert len(duplicates) and (duplicates.n_removed > 0.8 * duplicates.n_bytes).all()
    lines_by_shingle = defaultdict(set)
    seen_ngrams = set()
    for row in docs.itertuples():
        lines = {brute_force.shingles(line, 5) for line in row.text.split("\n")}
        ngrams = brute_force.shingles(row.text, 25)
        candidate_pairs = {
            (line, other)
            for line in lines
            for shingle in line
            for other in lines_by_shingle[shingle]
        }
        duplicate_lines = {
            line
            for line, other in candidate_pairs
            if brute_force.similar_pairs([line, other], 0.8)
        }
        assert not duplicate_lines & {
            brute_force.shingles(line, 5) for line in row.kept.split("\n")
        }
        assert row.kept == row.text or duplicate_lines or ngrams & seen_ngrams
        seen_ngrams |= ngrams
        for line in lines:
            for shingle in line:
                lines_by_shingle[shingle].add(line)


def test_flags_all_documents_containing_benchmark_items(spark, medium_tables):
    docs = read(medium_tables, "documents").merge(
        queries.spaced_seed_decontamination(spark, medium_tables).toPandas()
    )
    items = read(medium_tables, "benchmark").set_index("item_id").text
    contains_item = docs.text.map(lambda text: any(item in text for item in items))
    assert contains_item.any() and docs.contaminated[contains_item].all()
    for row in docs[docs.contaminated].itertuples():
        assert all(
            brute_force.has_matching_window(row.text, items[int(item_id)])
            for item_id in row.item_ids.split(",")
        )


def test_toxicity_metrics_on_held_out_data(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    scored = queries.ftrl_toxicity(spark, tables_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(key).encode()) % 5 == 0 for key in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(read(tables_dir, "labels"))
    assert roc_auc(held_out.toxic, held_out.score) > 0.97
    assert (held_out.predicted == held_out.toxic).mean() > 0.97


def test_language_id_accuracy_on_held_out_data(spark, medium_tables):
    docs = read(medium_tables, "documents").merge(
        queries.ppm_language_id(spark, medium_tables).toPandas()
    )
    assert list(docs.held_out) == [
        zlib.crc32(str(key).encode()) % 3 == 1 for key in docs.doc_id
    ]
    assert (docs.lang_pred == docs.lang)[docs.held_out].mean() > 0.99


def test_token_digests_match_tiktoken(spark, small_tables):
    ranks = vocabularies.parse_ranks(
        vocabularies.vocabulary_path(vocabularies.MULTILINGUAL_RANKS_FILE).read_bytes()
    )
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabularies.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    docs = read(small_tables, "documents")
    expected = [
        (
            key,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for key, text, ids in zip(
            docs.doc_id, docs.text, map(encoding.encode_ordinary, docs.text)
        )
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, small_tables), expected)


def test_top_documents_match_sql(spark, medium_tables):
    assert_matches_sql(
        queries.dual_tree_search(spark, medium_tables),
        medium_tables,
        queries_sql.TOP_DOCUMENTS_SQL,
    )


def test_spelling_variants_match_brute_force(spark, small_tables):
    text = " ".join(read(small_tables, "documents").text).encode().lower().decode()
    expected = brute_force.spelling_groups(
        re.findall("[a-zÀ-ÿ]+", text), min_length=8, ratio=2
    )
    assert any(form for _, form, *_ in expected)
    assert_rows(
        queries.spelling_variants(
            spark, small_tables, VariantConfig(min_length=8, ratio=2)
        ),
        expected,
    )


def test_exact_dedup_matches_sql(spark, medium_tables):
    assert_matches_sql(
        queries.bloom_exact_dedup(spark, medium_tables),
        medium_tables,
        queries_sql.EXACT_DUPLICATES_SQL,
    )
