"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.partitions import get_shuffle_partitions
from rooftally.sources.scratch import stage

# Maximum number of values collected to the driver for predicate pushdown.
MAX_PUSHDOWN_VALUES = 500


def null_safe_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``groups`` to ``df`` on ``keys`` using null-safe equality.

    A plain join on the keys of an aggregate reuses the aggregate's partitioning, and adaptive query execution
    (AQE) cannot split a hot key in such a join. The null-safe join forces a separate shuffle on both sides, so
    Spark can switch to a broadcast join if ``groups`` is small, or split skewed partitions.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return df.join(groups.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def semi_join_with_pushdown(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], sort_key: str
) -> DataFrame:
    """Return the rows of the large stored table ``df`` whose ``keys`` occur in ``lookup_df``. Null keys never match.

    If ``lookup_df`` has few distinct values of the files' ``sort_key``, they are pushed down to the scan, which reads
    only the Parquet pages that may contain them. Otherwise the keys are scanned in full, with the same result.
    """
    values = (
        lookup_df.select(sort_key).dropna().distinct().take(MAX_PUSHDOWN_VALUES + 1)
    )
    if len(values) <= MAX_PUSHDOWN_VALUES:
        df = df.filter(F.col(sort_key).isin([value for (value,) in values]))
    return df.join(lookup_df.select(*keys), list(keys), "left_semi")


def join_in_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    rows_per_block: int,
    join_hint: str | None = None,
) -> DataFrame:
    """Join ``left_df`` (alias ``a``) to ``right_df`` (alias ``b``) on a non-null ``key``, salting hot keys.

    A key that is hot on both sides has a small input but a large output. AQE only sees the input size, and may even
    coalesce such keys into one task. So a hot key's left rows are hashed into blocks for different tasks, and its
    right rows are replicated to every block. ``join_hint`` is applied to the left side of the final join.
    """

    def join_with_hint(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return (
            (left.hint(join_hint) if join_hint else left)
            .alias("a")
            .join(right.alias("b"), keys)
        )

    block_counts = left_df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_block).alias("_n_blocks")
    )
    hot_keys = stage(block_counts.filter("_n_blocks > 1"))
    if hot_keys.isEmpty():
        return join_with_hint(left_df, right_df, [key])

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_keys, key, "left")
            .fillna(1, "_n_blocks")
            .select(*df.columns, salt.alias("_block"))
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), key, "_block"
        )

    salted_left = repartition_with_salt(
        left_df, F.pmod(F.xxhash64(*left_df.columns), "_n_blocks")
    )
    replicated_right = repartition_with_salt(
        right_df, F.expr("explode(sequence(0, _n_blocks - 1))")
    )
    return join_with_hint(salted_left, replicated_right, [key, "_block"]).drop("_block")
