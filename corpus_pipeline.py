"""From raw documents to token ids: identify languages, drop near copies, cut repeats, drop benchmark leaks, encode.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages but the last
preserve their input columns, regardless of column names. Every stage processes texts of any length without truncation
and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from gangway.llm.bpe import encode_and_decode
from gangway.llm.partenum import drop_near_duplicates
from gangway.llm.ppm import UNDETERMINED_LANGUAGE, fit_language_model
from gangway.llm.queries import read_corpus_table
from gangway.llm.rows import sanitize_text
from gangway.llm.spaced_seeds import flag_contamination
from gangway.llm.suffix_dedup import PASSAGE_BYTES, dedup_substrings
from gangway.llm.vocabularies import MULTILINGUAL_RANKS_FILE, vocabulary_path
from gangway.runtime import discarding_intermediates, repartition_if_needed, store
from gangway.session import build_session

MIN_LANGUAGE_SCORE = 0.5
# If even the best language model cannot compress a text below its raw size, the text is in none of the known languages.
MAX_BITS_PER_BYTE = 8.0


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the corpus's ``lang`` column.

    Null texts and texts with no letters are dropped. Rows with a null ``lang`` are excluded from training but scored
    normally. If every ``lang`` is null, all texts containing a letter are kept. Long texts are scored in full, and
    duplicate rows are trained on and scored individually. A tie between languages counts as low confidence, unless
    they are the only two languages.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return (
        model.identify(_pack_documents(docs))
        .filter((col("lang_pred") != UNDETERMINED_LANGUAGE) & is_confident)
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents are connected when their sets of 5-word shingles are at least 80% similar. Null ids sort last, duplicate
    rows are kept once, and texts with no words are never clustered. Long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of long duplicate substrings from ``text`` and update ``n_chars``.

    Documents left blank, such as long duplicate rows, are dropped. Documents with no duplicate substring are unchanged,
    even if their text is null. Long texts are searched in full, including for duplicates within the same text.
    """
    deduped_df = dedup_substrings(_pack_documents(docs), PASSAGE_BYTES)
    is_unchanged = size("removed_spans") == 0
    document = col("document")
    n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
    updated_document = document.withField("text", col("kept_text")).withField(
        "n_chars", n_chars
    )
    filtered_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, document).otherwise(updated_document).alias("document")
    ).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated rows, meaning those that overlap an item in the ``benchmark`` table.

    Long texts are searched in full, null and empty texts never match, and duplicate rows are kept or dropped together.
    """
    flagged_df = flag_contamination(
        _pack_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and whether the ids decode back to the text.

    Long texts are encoded in full, null texts produce no ids, and duplicate rows are encoded independently.
    """
    decoded_df = encode_and_decode(docs, vocabulary_path(MULTILINGUAL_RANKS_FILE))
    round_trip = (col("decoded") == sanitize_text("text").cast("binary")).alias(
        "round_trip"
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return decoded_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, round_trip
    )


STAGES = [
    ("language_id", identify_languages),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = repartition_if_needed(read_corpus_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    with discarding_intermediates(spark):
        run(spark, args.tables).write.parquet(args.output)


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in a ``document`` struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
