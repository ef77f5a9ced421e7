"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

Each stage's output is written as Parquet and read back as the next stage's input. All stages but the last preserve
their input columns, including extra ones, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.jaccard import drop_near_duplicates
from rooftally.llm.jobs import tokenize_and_pack
from rooftally.llm.language import filter_languages, learn_profiles
from rooftally.llm.line_dedup import remove_repeated_runs, get_original_texts
from rooftally.llm.repetition import drop_repetitive
from rooftally.llm.tables import WORD_CHARACTER, read_corpus
from rooftally.session import build_session
from rooftally.sources.files import Folder
from rooftally.sources.scratch import resolve_output_folder, staging_area
from rooftally.sources.sinks import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or too short, including those with null or empty text.

    Each row is evaluated independently on its full text, so duplicate rows and null ids get no special handling.
    """
    return drop_repetitive(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the labelled documents.

    A null ``lang`` alone does not drop a row. If no document is labelled, there are no profiles and all rows are kept.
    Otherwise null or empty texts are dropped. Each row, duplicate or not, is evaluated independently on its full text.
    """
    profiles = learn_profiles(docs)
    return filter_languages(docs, profiles) if profiles else docs


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences, update ``n_chars``, and drop documents left empty.

    Texts that were already null or empty pass through unchanged, and long texts are not truncated. Null ids sort
    last. Rows with the same id and text get the same edits and are not deduplicated against each other.
    """
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_unchanged = F.col("n_removed_lines") == 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        ),
    }
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_CHARACTER))
    return filtered_df.select(
        *(updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents with at least 80% Jaccard similarity on five-word shingles.

    Line deduplication reduces a near duplicate to its edited lines, which no longer match anything. Documents that
    lost lines are therefore also compared on their original text, if ``sf_dir`` contains a documents table.

    The threshold is inclusive, and long texts are not truncated. Null or empty texts never match and are kept.
    Null ids sort last. Rows with the same id and text are deduplicated to one row.
    """
    has_originals = bool(sf_dir) and Folder(spark, sf_dir).has("documents.parquet")
    return drop_near_duplicates(
        docs,
        versions=(
            get_original_texts(docs, read_corpus(spark, sf_dir))
            if has_originals
            else None
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    A null or empty text yields one chunk containing only the separator; a long text yields several. Rows with null
    or duplicate ids are packed too. Chunks of equal length are ordered by id. Other columns are ignored.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents, writing each to a table named after it, and return the final table."""
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with staging_area(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), output_folder, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write each stage's table to")
    arguments = parser.parse_args()
    run(build_session("rooftally corpus pipeline"), arguments.input, arguments.output)
