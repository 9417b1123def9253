"""Model input, classifiers and scores with Spark MLlib.

Rows are split into training and held-out sets by a hash of the facility id
(see ``holdout_flag``), so the split never depends on partitioning. The
encoding (category indexes, one-hot blocks, median imputation) is fitted on
training rows only and shared by both classifiers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import holdout_flag
from loanbook.operators.history import labelled
from loanbook.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from loanbook.session import durable

SEED = 42
#: The most rows of a partition that models are fitted on.
PARTITION_ROWS = 100_000


def with_holdout(features: DataFrame) -> DataFrame:
    return features.withColumn("is_holdout", holdout_flag("facility_id"))


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows with the proxy label, the held-out flag and numerics as doubles."""
    return double_numerics(with_holdout(labelled(features)))


def double_numerics(rows: DataFrame) -> DataFrame:
    """``rows`` with the numeric predictors as doubles, last."""
    return rows.select(
        *[c for c in rows.columns if c not in NUMERIC_COLUMNS],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS],
    )


def category_index(training: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Per categorical column: each non-NULL training value's index by descending count, ties by value.

    One extra row per column (category NULL) takes the next index and stands
    for NULL and for values never seen in training.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns]))
    counts = training.select(values.alias("v")).select("v.*").groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    # NULL always has a row, even if no training row holds it.
    none = training.sparkSession.createDataFrame([(c, None, 0) for c in columns], "column_name string, category string, n long")
    counts = counts.unionByName(none).groupBy("column_name", "category").agg(F.sum("n").alias("training_rows"))
    # One row per distinct value of a column reaches this window; NULL comes last.
    order = Window.partitionBy("column_name").orderBy(F.col("category").isNull(), F.col("training_rows").desc(), "category")
    index = (F.row_number().over(order) - 1).cast("int")
    return counts.select("column_name", "category", index.alias("category_index"), "training_rows")


def encoding_stages(categorical=CATEGORICAL_COLUMNS, numeric=NUMERIC_COLUMNS) -> list:
    """Index, one-hot encode and impute; assemble the categorical blocks then the numerics."""
    idx = [f"{c}_idx" for c in categorical]
    ohe = [f"{c}_ohe" for c in categorical]
    imputed = [f"{c}_imp" for c in numeric]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
        Imputer(inputCols=list(numeric), outputCols=imputed, strategy="median", relativeError=0.001),
        VectorAssembler(inputCols=ohe + imputed, outputCol="features", handleInvalid="keep"),
    ]


def spread(rows: DataFrame, most: int = PARTITION_ROWS) -> DataFrame:
    """Stored ``rows``, dealt out anew by facility if a partition has more than ``most`` of them.

    A forest keeps a count per tree beside each row, so a partition takes far more room in
    training than its size in a shuffle suggests. Smaller tables keep their partitions.
    """
    sizes = rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).agg(F.max("n"), F.sum("n")).first()
    largest, total = sizes[0] or 0, sizes[1] or 0
    return rows.repartition(math.ceil(total / most) + 1, "facility_id") if largest > most else rows


def fit_encoding(training: DataFrame) -> PipelineModel:
    return Pipeline(stages=encoding_stages()).fit(training)


def fit_classifier(training: DataFrame, classifier) -> PipelineModel:
    """The encoding and ``classifier`` fitted on stored ``training`` rows, as one model that can be saved."""
    return Pipeline(stages=[*encoding_stages(), classifier]).fit(spread(training))


def feature_vectors(rows: DataFrame, encoding: PipelineModel) -> DataFrame:
    """facility_id, is_holdout and the model input as an array of doubles."""
    return encoding.transform(rows).select("facility_id", "is_holdout", vector_to_array("features").alias("features"))


def logistic_regression() -> LogisticRegression:
    """At most 100 iterations, no regularization, with intercept, standardized features."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=100,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        family="binomial",
    )


def random_forest() -> RandomForestClassifier:
    """100 trees of depth 6, gini impurity, 32 bins, bootstrap, seed 42."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=100,
        maxDepth=6,
        impurity="gini",
        maxBins=32,
        bootstrap=True,
        seed=SEED,
    )


@dataclass
class FittedModels:
    """Encoded rows of every facility and classifiers fitted on the training rows."""

    encoded: DataFrame
    models: dict

    def scores(self, name: str) -> DataFrame:
        """Every encoded row with ``risk_score``, the model's probability of label 1."""
        pred = self.models[name].transform(self.encoded)
        return pred.withColumn("risk_score", vector_to_array("probability")[1])


def fit_models(rows: DataFrame, classifiers: dict) -> FittedModels:
    """Fit the encoding and each classifier on training rows (``is_holdout`` false) only.

    The model rows are checkpointed once, so fitting and scoring never re-run
    validation; the encoded training rows are persisted while the classifiers
    iterate over them, and released afterwards.
    """
    rows = durable(rows)
    training = rows.filter(~F.col("is_holdout"))
    encoding = fit_encoding(training)
    encoded = encoding.transform(rows)
    train = encoding.transform(spread(training)).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = {name: clf.fit(train) for name, clf in classifiers.items()}
    finally:
        train.unpersist()
    return FittedModels(encoded, fitted)


SCORE_COLUMNS = (
    "borrower_id",
    "facility_id",
    "period_end_date",
    "risk_tier",
    "dpd_bucket",
    "utilization_ratio",
    "label",
    "risk_score",
    "is_holdout",
)


def score_portfolio(features: DataFrame, classifier=None) -> DataFrame:
    """Fit the forest (or another classifier) on training rows and score every facility."""
    fitted = fit_models(model_rows(features), {"model": classifier or random_forest()})
    return fitted.scores("model").select(*SCORE_COLUMNS)
