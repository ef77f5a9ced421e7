"""Test data builders and helpers for the LLM operators. All texts here are synthetic."""

import random
from collections.abc import Iterable
from types import ModuleType

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.tiles import verify
from tests.builders import make_dataframe

# Column names that the operators use internally, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "added",
    "doc",
    "key",
    "order",
    "range",
    "serial",
    "rank",
    "runs",
    "lines",
    "words",
    "a.b c",
)
# Values that would not survive a round trip through string serialisation.
TYPED_VALUES = {
    "seen_at": "TIMESTAMP '2024-03-25 12:00:00.123456Z'",
    "weights": "map(1, 'one', 2, NULL)",
    "fee": "CAST('12345678901234567890.123456789' AS DECIMAL(38, 9))",
    "nested": "array(struct(X'FF00' AS raw, double('-Infinity') AS low))",
    "missing": "int(NULL)",
}


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    return make_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None, int | None]]
) -> DataFrame:
    """Build a DataFrame of ``vec_id``, ``embedding`` and ``label`` with at most three partitions."""
    row_type = pa.struct(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type))
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add conflicting columns, each holding its own name, and the ``TYPED_VALUES`` columns."""
    typed_columns = {name: F.expr(value) for name, value in TYPED_VALUES.items()}
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
        | typed_columns
    )


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    """Return whether the result has rows and preserves ``CONFLICTING_COLUMN_NAMES`` and ``TYPED_VALUES`` columns."""
    (expected,) = (
        with_conflicting_columns(result_df.sparkSession.range(1))
        .drop("id")
        .toArrow()
        .to_pylist()
    )
    actual = result_df.toArrow().select(list(expected)).to_pylist()
    return bool(actual) and all(row == expected for row in actual)


def random_words(
    rng: random.Random, n: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate ``n`` random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(5, 9))) for _ in range(n)]


def count_comparisons(
    monkeypatch: pytest.MonkeyPatch, operator: ModuleType
) -> list[int]:
    """Patch the operator's verification step and return a list that records each call's candidate pair count."""
    counts = []

    def verify_spy(tile_pairs_df: DataFrame, *args) -> DataFrame:
        counts.append(
            tile_pairs_df.selectExpr(
                "coalesce(sum(size(one) * size(other)), 0)"
            ).first()[0]
        )
        return verify(tile_pairs_df, *args)

    monkeypatch.setattr(operator, "verify", verify_spy)
    return counts


def connected_component_labels(
    n_rows: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each row with the smallest row index in its connected component."""
    labels = list(range(n_rows))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
