"""Time-based holdout splits and evaluation metrics."""

import numpy as np
from pyspark.sql import DataFrame

from rooftally.functions.sql import aliased_columns, with_columns

HELD_OUT_DAYS = 14

_PROBABILITY_BINS = 10_000


def with_holdout_split(
    df: DataFrame,
    archive: DataFrame,
    date_col: str = "first_seen",
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Add ``age`` (days from ``date_col`` to the archive's latest run) and flag the most recent rows as ``held_out``."""
    with_latest_run = df.withColumn(
        "_latest_run", archive.selectExpr("max(run_date)").scalar()
    )
    age = f"datediff(_latest_run, {date_col})"
    return with_columns(
        with_latest_run, age=age, held_out=f"{age} < {held_out_days}"
    ).drop("_latest_run")


def accuracy_report(
    predictions: DataFrame, label_col: str, prediction_col: str, majority_class: object
) -> dict:
    """Compute holdout accuracy for the model and for a baseline that always predicts ``majority_class``."""
    holdout = predictions.filter(f"held_out AND {label_col} IS NOT NULL")
    metrics = aliased_columns(
        n_held_out="count(*)",
        accuracy=f"avg(int({label_col} <=> {prediction_col}))",
        baseline_accuracy="avg(int(is_commonest))",
    )
    return (
        holdout.withColumn(
            "is_commonest", holdout[label_col].eqNullSafe(majority_class)
        )
        .select(metrics)
        .first()
        .asDict()
    )


def ranking_report(predictions: DataFrame, label_col: str) -> dict:
    """Compute holdout class counts and the ROC AUC of ``probability``. AUC is None unless both classes are present."""
    bins = (
        predictions.filter(f"held_out AND {label_col} IS NOT NULL")
        .groupBy(aliased_columns(bin=f"floor(probability * {_PROBABILITY_BINS})"))
        .agg(
            *aliased_columns(
                n_true=f"count_if({label_col})", n_false=f"count_if(NOT {label_col})"
            )
        )
    )
    _, n_true, n_false = np.array(sorted(bins.collect()), dtype=float).reshape(-1, 3).T
    n_pairs = n_true.sum() * n_false.sum()
    n_concordant = n_true @ (n_false.cumsum() - n_false / 2)
    return {
        "n_held_out_true": int(n_true.sum()),
        "n_held_out_false": int(n_false.sum()),
        "area_under_roc": float(n_concordant / n_pairs) if n_pairs else None,
    }
