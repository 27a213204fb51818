"""Document fixtures covering the edge cases that the corpus operators must handle."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gangway.runtime import create_small_df
from tests.llm.brute_force import generate_text

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id",
        "score",
        "bucket",
        "set_id",
        "frequency",
        "removed_spans",
        "kept",
        "token_ids",
        "item_ids",
        "0",
    ),
    *("digest", "whole", "block", "keep_id", "word", "run", "n", "rank", "terms"),
)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blank and very long texts, a duplicate row and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "one"),
        (9005, generate_text("long", 40_000)),
        (9006, generate_text("twice", 70)),
        (9006, generate_text("twice", 70)),
        (9007, generate_text("first of an id", 60)),
        (9007, generate_text("second of an id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
    ]


@pytest.fixture(scope="session")
def documents(spark):
    """Return a DataFrame factory for ``(doc_id, text)`` or ``(doc_id, text, lang)`` that adds conflicting columns."""

    def create_documents(rows: list[tuple]) -> DataFrame:
        df = create_small_df(
            spark,
            [(*row, None)[:3] for row in rows],
            "doc_id bigint, text string, lang string",
        )
        return (
            df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
            .repartition(3)
            .checkpoint()
        )

    return create_documents
