"""Linear models over hashed token features.

Each row is represented by an array of tokens: words, and tags such as 'bedrooms=2'. A missing or unseen value is
just another token, so no imputation is needed and every row gets a prediction. Feature hashing keeps the model
size fixed regardless of the number of distinct words and agents.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.sql import comma_separated, with_columns
from rooftally.sources.files import Folder

# Feature vector sizes: small for low-cardinality tags, large for open vocabularies such as words or agents.
SMALL_FEATURE_SIZE = 2**10
LARGE_FEATURE_SIZE = 2**13

MAX_ITERATIONS = 200
RIDGE_PENALTY = 0.01

log = logging.getLogger(__name__)


def categorical_tokens(**values: str) -> str:
    """Build a SQL array with a 'name=value' token for each expression, or 'name=' if it is null."""
    tokens = (
        f"concat_ws('', '{name}=', string({value}))" for name, value in values.items()
    )
    return f"array({comma_separated(tokens)})"


def log_band(value_expr: str, bands_per_doubling: float) -> str:
    """Build a SQL expression that buckets a positive number on a log scale. Other numbers yield null."""
    return f"try_cast(rint(log2({value_expr}) * {bands_per_doubling}) AS INT)"


def with_features(
    df: DataFrame, *token_arrays: str, size: int = SMALL_FEATURE_SIZE
) -> DataFrame:
    """Add a ``features`` vector by hashing the tokens in the given array expressions."""
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=size, binary=True
    )
    return hashing_tf.transform(
        with_columns(df, _tokens=f"concat({comma_separated(token_arrays)})")
    ).drop("_tokens")


@dataclass(frozen=True)
class TokenModel:
    """A linear model that predicts the ``target`` column from the ``features`` column.

    Attributes:
        fitted: the MLlib model; None if the training data had fewer than two distinct targets.
        outcomes: the boolean classes that a classifier saw during training.
        converged: whether training converged before the iteration limit.
    """

    fitted: LinearRegressionModel | LogisticRegressionModel | None
    outcomes: list[bool]
    converged: bool = True

    @classmethod
    def fit_regression(cls, train_df: DataFrame) -> "TokenModel":
        """Fit a ridge regression weighted by ``weight``, solving the normal equations exactly in one pass."""
        (has_variance,) = train_df.selectExpr("min(target) < max(target)").first()
        if not has_variance:
            return cls(None, [])
        estimator = LinearRegression(
            labelCol="target",
            weightCol="weight",
            solver="normal",
            regParam=RIDGE_PENALTY,
        )
        return cls(estimator.fit(train_df), [])

    @classmethod
    def fit_chances(
        cls, train_df: DataFrame, caution: float, max_iterations: int = MAX_ITERATIONS
    ) -> "TokenModel":
        """Fit a logistic regression. ``caution`` sets the L2 regularisation, which shrinks rare tokens' weights."""
        class_counts = dict(train_df.groupBy("target").count().collect())
        if len(class_counts) < 2:
            return cls(None, list(class_counts))
        reg_param = caution / sum(class_counts.values())
        estimator = LogisticRegression(
            maxIter=max_iterations, tol=1e-4, regParam=reg_param, standardization=False
        )
        fitted = estimator.fit(with_columns(train_df, label="int(target)"))
        converged = fitted.summary.totalIterations < max_iterations
        if not converged:
            log.warning("Training had not converged after %d passes", max_iterations)
        return cls(fitted, sorted(class_counts), converged)

    def estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the regression prediction as ``output_col``, or 0 if no model was fitted."""
        if self.fitted is None:
            return df.withColumn(output_col, F.lit(0.0))
        return self.fitted.transform(df).selectExpr(
            *df.columns, f"prediction AS {output_col}"
        )

    def chance(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of the positive class as ``output_col``, or 0.5 if the training data was empty."""
        if self.fitted is None:
            return df.withColumn(
                output_col, F.lit(float(next(iter(self.outcomes), 0.5)))
            )
        probability = vector_to_array(F.col("probability"))[1]
        return self.fitted.transform(df).select(
            *df.columns, probability.alias(output_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one."""
        if self.fitted is not None:
            self.fitted.write().overwrite().save(f"{path}/weights")
        metadata = {
            "has_weights": self.fitted is not None,
            "outcomes": self.outcomes,
            "converged": self.converged,
        }
        Folder(spark, path).write_json("model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenModel":
        """Load a model written by ``save``."""
        metadata = Folder(spark, path).read_json("model.json")
        model_class = (
            LogisticRegressionModel if metadata["outcomes"] else LinearRegressionModel
        )
        fitted = (
            model_class.load(f"{path}/weights") if metadata["has_weights"] else None
        )
        return cls(fitted, metadata["outcomes"], metadata["converged"])
