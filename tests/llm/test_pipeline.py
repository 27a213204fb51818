"""Test that each corpus pipeline stage removes only the bad data injected for it."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from gangway.runtime import store
from tests.llm.brute_force import replace_words, generate_text
from tests.support import column

LEAK = generate_text("benchmark", 20)
PASSAGE = generate_text("passage", 51)


@pytest.fixture
def tables(frame, tmp_path) -> str:
    frame("item_id bigint, text string", [(1, LEAK)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def add_corpus_columns(docs_df):
    return docs_df.withColumns(
        {
            "source": lit(None).cast("string"),
            "n_chars": length("text"),
            "document": lit("mine"),
        }
    )


def test_chained_stages_remove_expected_rows(spark, documents, odd_rows, tables):
    clean_rows = [
        (key, generate_text(key, 150, language), language)
        for key, language in enumerate(["aa", "bb"] * 5)
    ]
    dirty_rows = [
        (20, "1234 5678"),
        (21, generate_text(21, 80, "cc")),
        (22, clean_rows[0][1]),
        (23, replace_words(clean_rows[2][1], [70])),
        *(
            (key, f"{generate_text(key, 90)} {PASSAGE} {generate_text(-key, 90)}")
            for key in (24, 25)
        ),
        (26, PASSAGE),
        (27, f"{generate_text(27, 90)} {replace_words(LEAK, [9])}"),
    ]
    docs_df = add_corpus_columns(documents([*clean_rows, *dirty_rows, *odd_rows]))
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, tables))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            sorted(
                column(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id")),
                    "doc_id",
                ),
                key=str,
            )
        )
        docs_df = output_df
    assert dropped_ids == [[20, 21, 9001, 9002, 9003, None], [22, 23, 9006], [26], [27]]

    rows = docs_df.collect()
    original_rows = {row[:2] for row in (*clean_rows, *odd_rows)}
    assert sorted(
        row.doc_id for row in rows if (row.doc_id, row.text) not in original_rows
    ) == [24, 25]
    assert all(
        PASSAGE[:40] not in row.text and row.n_chars == len(row.text) for row in rows
    )
    assert {
        (row.score, row.removed_spans, row.item_ids, row.document) for row in rows
    } == {("mine",) * 4}
    encoded_rows = corpus_pipeline.tokenise(spark, docs_df, tables).collect()
    assert len(encoded_rows) == len(rows) and all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in encoded_rows
    )


@pytest.mark.parametrize(("number", "lost"), list(enumerate([4, 1, 2, 0, 0])))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, documents, odd_rows, tables, number, lost
):
    _, stage = corpus_pipeline.STAGES[number]
    assert (
        len(stage(spark, add_corpus_columns(documents(odd_rows)), tables).collect())
        == len(odd_rows) - lost
    )


def test_pipeline_handles_empty_corpus(spark, documents, tables):
    add_corpus_columns(documents([])).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
