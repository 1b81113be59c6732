"""Tree ensembles trained on unscaled features. Category codes are treated as numeric.

Both ensembles take a DataFrame of features and labels, and return a model that adds
``predicted_rating`` to any DataFrame with the feature columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from formulint.models import forest
from formulint.models.features import FEATURES, LABEL, PREDICTION, SEED
from formulint.runtime import checkpoint

# Every task sends a full set of split statistics per tree level, regardless of its row count.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 250_000
TASKS_FOR_SMALL_TABLES = 8

# All other features are derived from these columns and are non-decreasing in the last one.
_SORT_COLUMNS = (
    "product_type_encoded",
    "brand_encoded",
    "restricted_ingredient_count",
    "cmr_count",
    "price_usd",
)


def fit_forest(training: DataFrame, **sizes: int) -> forest.Forest:
    """Partition and sort the training data, then fit a random forest with ``grow_forest``."""
    return grow_forest(sort_by_features(training), **sizes)


def grow_forest(
    laid_out: DataFrame, trees: int = 100, depth: int = 10, seed: int = SEED
) -> forest.Forest:
    """Train a random forest on bootstrap samples, considering every feature at every split.

    ``laid_out`` must be the output of ``sort_by_features``, or a subset of it.
    """
    return forest.train_forest(laid_out, trees, depth, seed)


def sort_by_features(df: DataFrame) -> DataFrame:
    """Range-partition and sort by features so tasks can aggregate similar products before shuffling.

    ``product_id`` is the last range key, which spreads skewed feature values across partitions.
    """
    partitioned_df = df.repartitionByRange(
        _choose_num_partitions(df), *_SORT_COLUMNS, "product_id"
    )
    return checkpoint(partitioned_df.sortWithinPartitions(*_SORT_COLUMNS))


def fit_boosting(
    training: DataFrame,
    trees: int = 100,
    depth: int = 5,
    learning_rate: float = 0.1,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted trees, each correcting a ``learning_rate`` fraction of the residual.

    Boosting scans its input once per tree level. Under squared error, products with identical
    features can be aggregated into one row with their mean rating, weighted by their count, so
    those hundreds of scans only read the distinct feature rows.
    """
    weighted_df = training.groupBy(*FEATURES).agg(
        F.round(avg(LABEL), 12).alias(LABEL), count("*").alias("weight")
    )
    regressor = GBTRegressor(
        labelCol=LABEL,
        weightCol="weight",
        predictionCol=PREDICTION,
        lossType="squared",
        maxIter=trees,
        maxDepth=depth,
        # MLlib fits each tree to twice the residual.
        stepSize=learning_rate / 2,
        seed=seed,
        maxBins=64,
    )
    return _fit(regressor, partition_by_key(weighted_df, FEATURES))


def partition_by_key(df: DataFrame, key: Sequence[str] = ("product_id",)) -> DataFrame:
    """Repartition by ``key``, sort and checkpoint to get a deterministic row order.

    MLlib samples by row position, so this makes the model reproducible regardless of input order,
    cluster size or executor loss. Sorting by features also improves CPU cache locality, since
    similar rows reach the same tree nodes.
    """
    num_partitions = _choose_num_partitions(df)
    return checkpoint(
        df.repartition(num_partitions, *key).sortWithinPartitions(*FEATURES, *key)
    )


def _choose_num_partitions(df: DataFrame) -> int:
    row_count = max(df.count(), 1)
    min_partitions = min(
        TASKS_FOR_SMALL_TABLES, math.ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(min_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))


def _fit(estimator: Estimator, laid_out: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return PipelineModel([assembler, estimator.fit(assembler.transform(laid_out))])
