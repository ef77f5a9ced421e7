"""A multiclass weighted-voting classifier, stored as a table and applied with a join.

Each token votes for its most frequent class, weighted by how reliably it predicts that class. A row gets the class
with the highest total weight, so a discriminative word such as 'bungalow' outweighs many uninformative ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.sql import aliased_columns
from rooftally.operators.pick import first_per_key
from rooftally.sources.files import Folder
from rooftally.sources.scratch import stage
from rooftally.sources.sinks import write_table

# Smoothing pseudocount added to each token's total count to down-weight rare tokens.
CAUTION = 3
# A vote's weight is the token's smoothed precision raised to this power.
SHARPNESS = 12


@dataclass(frozen=True)
class TokenVotes:
    """A voting classifier that predicts the ``target`` column from the ``tokens`` column.

    Attributes:
        votes: ``token``, ``target`` and ``weight``, one row per token.
        commonest: the majority class, used for rows with no known token; None if the training data was empty.
    """

    votes: DataFrame
    commonest: object

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TokenVotes":
        """Fit the model by counting token and class co-occurrences over all training rows."""
        grouped = train_df.selectExpr(
            "explode(array_distinct(tokens)) AS token", "target"
        ).groupBy("token", "target")
        top_classes = first_per_key(
            grouped.agg(*aliased_columns(n="count(*)")),
            ["token"],
            ["-n", "target"],
            n_seen="sum(n)",
        )
        votes = top_classes.selectExpr(
            "token", "target", f"pow(n / (n_seen + {CAUTION}), {SHARPNESS}) AS weight"
        )
        (majority_class,) = (
            train_df.groupBy("target")
            .count()
            .selectExpr("min(struct(-count, target)).target")
            .first()
        )
        return cls(stage(votes), majority_class)

    def classify(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class as ``output_col``. Requires a unique ``row_id``; ties go to the smallest class."""
        row_votes = df.selectExpr(
            "row_id", "explode(array_distinct(tokens)) AS token"
        ).join(self.votes, "token")
        # Decimal sums do not depend on row order, which keeps near ties deterministic.
        scores = row_votes.groupBy("row_id", "target").agg(
            *aliased_columns(total="sum(CAST(weight AS DECIMAL(18, 17)))")
        )
        top_classes = first_per_key(
            scores, ["row_id"], ["-total", "target"]
        ).selectExpr("row_id", "target AS _winner")
        prediction = F.coalesce("_winner", F.lit(self.commonest)).alias(output_col)
        return df.join(top_classes, "row_id", "left").select(*df.columns, prediction)

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one."""
        write_table(self.votes, path, "votes")
        Folder(self.votes.sparkSession, path).write_json(
            "model.json", {"commonest": self.commonest}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenVotes":
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/votes"),
            Folder(spark, path).read_json("model.json")["commonest"],
        )
