"""Metrics, cross-validation and coefficient rankings for the rating models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from formulint.functions.numbers import percent, pooled_t_test, sample_summary
from formulint.models import linear, trees
from formulint.models.features import (
    LABEL,
    PREDICTION,
    SEED,
    hash_uniform,
    is_training,
    with_folds,
)
from formulint.models.forest import Forest
from formulint.runtime import checkpoint, create_local_dataframe, map_concurrently
from formulint.sources.schemas import DOUBLE, INT, TEXT, build_schema

FOLDS = 10
CONCURRENT_FITS = 5
TOP_OVERALL = 5
TOP_IN_DIRECTION = 3


def _residual() -> Column:
    return col(LABEL) - col(PREDICTION)


def _rmse(residual: Column) -> Column:
    return sqrt(avg(residual * residual)).alias("rmse")


def _mae(residual: Column) -> Column:
    return avg(F.abs(residual)).alias("mae")


def residual_summary(predictions: DataFrame) -> DataFrame:
    """Summarize the test set residuals in one row. A positive residual is an underprediction."""
    residual = when(~is_training(), _residual())
    return predictions.agg(
        count("*").alias("product_count"),
        count_if(~is_training()).alias("test_count"),
        avg(residual).alias("mean_residual"),
        stddev_pop(residual).alias("std_residual"),
        F.min(residual).alias("min_residual"),
        F.max(residual).alias("max_residual"),
        _rmse(residual),
        _mae(residual),
    )


def regression_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``test_count``, ``rmse``, ``mae`` and ``r2`` per group, skipping null predictions."""
    residual = _residual()
    unexplained_ratio = try_divide(
        F.sum(residual * residual), sample_summary(col(LABEL))["squares"]
    )
    return (
        predictions.filter(residual.isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("test_count"),
            _rmse(residual),
            _mae(residual),
            (1 - unexplained_ratio).alias("r2"),
        )
    )


def leaderboard(
    predictions: Mapping[str, DataFrame], features_df: DataFrame, selected_model: str
) -> DataFrame:
    """Rank models by test RMSE, alongside the baseline RMSE of always predicting the mean."""
    metrics = regression_metrics(
        _union_model_frames(predictions).filter(~is_training()), "model"
    )
    ranking = sort_array(
        collect_list(struct("rmse", "model", "mae", "r2", "test_count"))
    )
    baseline = features_df.agg(
        struct(
            count("*").alias("product_count"), stddev_samp(LABEL).alias("baseline_rmse")
        )
    )
    return (
        metrics.agg(ranking.alias("board"))
        .withColumn("overall", baseline.scalar())
        .select("*", posexplode("board").alias("index", "entry"))
        .select(
            "entry.model",
            (col("index") + 1).alias("place"),
            "entry.rmse",
            "entry.mae",
            "entry.r2",
            expr("entry.rmse - board[0].rmse AS gap_to_best"),
            "overall.product_count",
            "entry.test_count",
            "overall.baseline_rmse",
            (col("entry.model") == selected_model).alias("selected"),
        )
    )


def _union_model_frames(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("model", lit(name)) for name, df in dfs_by_model.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def validate_linear(features_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Cross-validate the linear model on product ID ranges; return per-fold and summary RMSE."""
    folds_df = _with_complete_folds(features_df, ["product_id"], folds)
    fold_metrics = regression_metrics(_predict_linear_out_of_fold(folds_df), "fold_no")
    summary = fold_metrics.agg(
        _fold_list(), *_fold_rmse_stats(), F.min("rmse"), F.max("rmse")
    ).toDF("folds", "mean_rmse", "std_rmse", "min_rmse", "max_rmse")
    variation = percent(col("std_rmse"), col("mean_rmse")).alias("variation_pct")
    return summary.select(inline("folds"), *summary.columns[1:], variation)


def compare_with_forest(
    training: DataFrame,
    folds: int = FOLDS,
    fit_forest: Callable[[DataFrame], Forest] = trees.grow_forest,
) -> DataFrame:
    """Cross-validate the linear model and a forest on the same random folds and t-test the RMSE."""
    random_order = [hash_uniform("product_id", f"folds-{SEED}"), "product_id"]
    folds_df = trees.sort_by_features(
        _with_complete_folds(training, random_order, folds)
    )
    linear_metrics = checkpoint(
        regression_metrics(_predict_linear_out_of_fold(folds_df), "fold_no")
    )
    metrics_by_model = {
        "linear": linear_metrics,
        "forest": _cross_validate_ensemble(folds_df, linear_metrics, fit_forest),
    }
    fold_metrics = _union_model_frames(metrics_by_model)
    model, rmse = col("model"), col("rmse")
    rmse_stats = fold_metrics.agg(
        *(
            sample_summary(when(model == name, rmse)).alias(name)
            for name in metrics_by_model
        )
    )
    t_test = rmse_stats.select(struct(*pooled_t_test(*map(col, metrics_by_model))))
    return (
        fold_metrics.groupBy("model")
        .agg(_fold_list(), *_fold_rmse_stats())
        .withColumn("test", t_test.scalar())
        .select("model", inline("folds"), "mean_rmse", "std_rmse", "test.*")
    )


def _with_complete_folds(
    df: DataFrame, order_by: list[Column | str], folds: int
) -> DataFrame:
    """Assign folds, returning an empty DataFrame if there are fewer rows than folds."""
    folds_df, row_count = with_folds(df, order_by, folds)
    return folds_df.filter(lit(row_count >= folds))


def _fold_list() -> Column:
    return sort_array(collect_list(struct("fold_no", "test_count", "rmse"))).alias(
        "folds"
    )


def _fold_rmse_stats() -> list[Column]:
    return [avg("rmse").alias("mean_rmse"), stddev_pop("rmse").alias("std_rmse")]


def _predict_linear_out_of_fold(folds_df: DataFrame) -> DataFrame:
    """Return out-of-fold predictions. Moments are additive, so all fits share a single pass."""
    moments = linear.compute_group_moments(folds_df, col("fold_no"))
    prediction = lit(None).cast("double")
    for fold in moments:
        model = linear.least_squares(
            reduce(add, (moments[n] for n in sorted(moments) if n != fold))
        )
        prediction = when(col("fold_no") == fold, model.prediction()).otherwise(
            prediction
        )
    return folds_df.select("fold_no", LABEL, prediction.alias(PREDICTION))


def _cross_validate_ensemble(
    folds_df: DataFrame,
    reference_metrics: DataFrame,
    fit: Callable[[DataFrame], Forest],
) -> DataFrame:
    """Compute per-fold metrics with the same folds and schema as ``reference_metrics``.

    Fits run concurrently because a single fit leaves cores idle.
    """

    def evaluate_fold(fold: int) -> Row:
        is_held_out = col("fold_no") == fold
        predictions = fit(folds_df.filter(~is_held_out)).transform(
            folds_df.filter(is_held_out)
        )
        return regression_metrics(predictions, "fold_no").first()

    spark = folds_df.sparkSession
    folds = [row.fold_no for row in reference_metrics.collect()]
    return create_local_dataframe(
        spark,
        map_concurrently(spark, evaluate_fold, folds, CONCURRENT_FITS),
        reference_metrics.schema,
    )


def coefficient_ranking(
    spark: SparkSession, model: linear.LinearFit | None
) -> DataFrame:
    """Return the intercept, then the coefficients ranked by magnitude, overall and per sign."""
    terms = []
    if model is not None:
        weights = sorted(
            zip(model.scaling.features, model.weights), key=lambda w: (-abs(w[1]), w[0])
        )
        terms = [("intercept", model.intercept, None)]
        terms += [(*term, rank) for rank, term in enumerate(weights, start=1)]
    terms_df = create_local_dataframe(
        spark, terms, build_schema(term=TEXT, coefficient=DOUBLE, place=INT)
    )

    weight = col("coefficient")
    rank = col("place")
    direction = col("direction")
    sign = when(weight > 0, "positive").when(weight < 0, "negative").otherwise("zero")
    direction_rank = row_number().over(Window.partitionBy(direction).orderBy(rank))
    is_top_in_direction = (col("direction_place") <= TOP_IN_DIRECTION) & (
        direction != "zero"
    )
    return (
        terms_df.withColumn("direction", when(rank.isNotNull(), sign))
        .withColumn("direction_place", when(rank.isNotNull(), direction_rank))
        .withColumn("top_overall", (rank <= TOP_OVERALL).eqNullSafe(True))
        .withColumn("top_in_direction", is_top_in_direction.eqNullSafe(True))
        .orderBy(rank)
    )
