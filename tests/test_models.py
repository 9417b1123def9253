import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanbook.operators import models
from loanbook.plans.features import build_features
from loanbook.plans import scoring, validation
from loanbook.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def fitted(spark):
    features = build_features(spark, os.path.join(data_root(), "sf0.01"))
    rows = models.model_rows(features)
    return rows, models.fit_models(
        rows, {"logistic_regression": models.logistic_regression(), "random_forest": models.random_forest()}
    )


def test_category_index_matches_string_indexer(spark, fitted):
    rows, fit = fitted
    table = models.category_index(rows.filter(~F.col("is_holdout"))).collect()
    encoding = models.fit_encoding(rows.filter(~F.col("is_holdout")))
    indexer = encoding.stages[0]
    for column, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        ours = sorted((r.category_index, r.category) for r in table if r.column_name == column)
        assert [c for _, c in ours] == list(labels) + [None], column


def test_feature_vector_layout(spark, fitted):
    rows, _ = fitted
    training = rows.filter(~F.col("is_holdout"))
    encoding = models.fit_encoding(training)
    vectors = models.feature_vectors(rows, encoding)
    categories = models.category_index(training).filter(F.col("category").isNotNull()).count()
    lengths = {r[0] for r in vectors.select(F.size("features")).distinct().collect()}
    assert lengths == {categories + len(NUMERIC_COLUMNS)}
    assert vectors.count() == rows.count()
    nan_free = vectors.filter(F.exists("features", lambda x: F.isnan(x))).count()
    assert nan_free == 0


def test_split_ignores_partitioning(spark, fitted):
    rows, _ = fitted
    a = {r.facility_id for r in rows.filter("is_holdout").select("facility_id").collect()}
    b = {r.facility_id for r in rows.repartition(3).filter("is_holdout").select("facility_id").collect()}
    assert a == b and 0.15 < len(a) / rows.count() < 0.35


def test_vector_entries(fitted):
    """Every entry against plain Python; a gap takes a training value next to the median."""
    rows = fitted[0].collect()
    training = [r for r in rows if not r.is_holdout]
    known = lambda x: x is not None and x == x
    categories, ranks = {}, {}
    for c in CATEGORICAL_COLUMNS:
        counts = Counter(r[c] for r in training if r[c] is not None)
        categories[c] = sorted(counts, key=lambda v: (-counts[v], v))
    for c in NUMERIC_COLUMNS:
        ranks[c] = sorted(r[c] for r in training if known(r[c]))
    encoding = models.fit_encoding(fitted[0].filter(~F.col("is_holdout")))
    vectors = {r.facility_id: r.features for r in models.feature_vectors(fitted[0], encoding).collect()}
    gaps = 0
    for r in rows:
        found = iter(vectors[r.facility_id])
        for c in CATEGORICAL_COLUMNS:
            assert [next(found) for _ in categories[c]] == [float(r[c] == v) for v in categories[c]]
        for c in NUMERIC_COLUMNS:
            entry, near = next(found), len(ranks[c]) // 1000 + 1
            middle = len(ranks[c]) // 2
            gaps += not known(r[c])
            assert entry == r[c] if known(r[c]) else ranks[c][middle - near] <= entry <= ranks[c][middle + near]
    assert gaps


def test_kpis(spark):
    root = os.path.join(data_root(), "sf0.001")
    kpis = scoring.run_kpis(spark, root).first()
    rows = models.model_rows(build_features(spark, root)).collect()
    held = [r for r in rows if r.is_holdout]
    used = [r.utilization_ratio for r in held if r.utilization_ratio is not None]
    rejected = (validation.quarantine_borrowers, validation.quarantine_facilities, validation.quarantine_payments)
    assert (kpis.facilities, kpis.test_size) == (len(rows), len(held))
    assert kpis.quarantined_records == sum(query(spark, root).count() for query in rejected)
    assert kpis.high_risk_rate == pytest.approx(sum(r.label for r in held) / len(held))
    assert kpis.mean_utilization == pytest.approx(sum(used) / len(used))
    assert kpis.best_auc == pytest.approx(max(r.auc for r in scoring.model_comparison(spark, root).collect()), abs=0.02)


def test_training_partitions_are_bounded(spark):
    rows = spark.range(1000).selectExpr("concat('F', id) AS facility_id", "id").coalesce(1)
    spread = models.spread(rows, most=100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200
    assert models.spread(rows, most=1000).rdd.getNumPartitions() == 1 and models.spread(rows.limit(0)).count() == 0
