"""Logistic regression for a binary ``label`` over categorical features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gatehouse.sources.storage import checkpoint_df

_HASHED_FEATURES = 1 << 14
# L2 penalty strength as an equivalent number of examples, so regularisation weakens as the data grows.
_PRIOR_STRENGTH = 2.0
_CELLS_PER_TASK = 100_000
_SCORE_DECIMALS = 6


def fit_classifier(
    examples_df: DataFrame, feature_columns: Sequence[str]
) -> PipelineModel:
    """Fit an L2-regularised logistic regression on categorical string columns.

    Duplicate examples are first aggregated into weighted rows, so the cost of an iteration depends
    only on the number of distinct examples. One example with null features is added per label, so
    the model is still defined when the input is empty or has a single class.
    """
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label")
    )
    weighted_df = checkpoint_df(
        examples_df.select(*feature_columns, "label")
        .unionByName(prior_df, allowMissingColumns=True)
        .groupBy(*feature_columns, "label")
        .agg(count("*").alias("weight"))
    )
    row_count, total_weight = weighted_df.agg(count("*"), F.sum("weight")).first()
    # Partition and sort deterministically so that the optimiser sums in the same order on every run.
    training_df = weighted_df.repartition(
        row_count // _CELLS_PER_TASK + 1, *feature_columns
    ).sortWithinPartitions(*feature_columns, "label")
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability``, the predicted probability of label 1."""
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias("probability"))
