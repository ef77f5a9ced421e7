"""Corpus table schemas and column helpers shared by all operators."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.session import configure

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Matches any character except ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_corpus(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from Parquet."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{input_dir}/{table_name}.parquet")
    )


def limit_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Cap the session's Arrow batch size. Each batch is held off-heap twice, by the JVM and by Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def document_key() -> Column:
    """Build a key that distinguishes documents even with duplicate ids, and sorts by id with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any existing columns with the same names."""
    return merge_struct_fields(
        df.select(F.struct("*").alias("row"), struct.alias("added"))
    )


def merge_struct_fields(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns. ``added`` takes precedence on name collisions."""
    added_cols = {name.lower() for name in df.schema["added"].dataType.names}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "added.*"
    )


def pack_columns(df: DataFrame, names: Sequence[str]) -> Column:
    """Pack zero or more columns into a struct that is Arrow-compatible regardless of the column names."""
    return F.struct(
        F.lit(True).alias("is_row"),
        *(_quoted_column(df, name).alias(f"c{i}") for i, name in enumerate(names)),
    )


def unpacked(struct: str | Column, names: Sequence[str]) -> list[Column]:
    """Extract the columns from a ``pack_columns`` struct, restoring their original names."""
    struct_col = F.col(struct) if isinstance(struct, str) else struct
    return [struct_col[f"c{i}"].alias(name) for i, name in enumerate(names)]


def _quoted_column(df: DataFrame, name: str) -> Column:
    return df["`" + name.replace("`", "``") + "`"]
