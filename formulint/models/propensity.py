"""Propensity score matching to estimate the effect of CMR ingredients on ratings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    least,
    lit,
    when,
    zip_with,
)

from formulint.models.features import LABEL, CategoryCodes
from formulint.models.linear import NotConvergedError
from formulint.operators.joins import skew_aware_join
from formulint.operators.ordering import with_running_total
from formulint.runtime import checkpoint

MAX_ITERATIONS = 2000

_NULL_MATCH_COLUMNS = (
    "double(NULL) AS propensity",
    "bigint(NULL) AS match_count",
    "double(NULL) AS matched_rating",
    "double(NULL) AS cmr_effect",
)


def estimate_matched_effect(features_df: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Match each CMR product to its nearest non-CMR controls by propensity score, including ties.

    ``cmr_effect`` is the average treatment effect on the treated (ATT): the mean of each CMR
    product's rating minus its matched rating. The effect, propensity and match columns are null if
    all products or none have a CMR ingredient.
    """
    output_cols = ["product_id", LABEL, col("has_cmr").cast("int")]
    propensity = fit_propensity(features_df, codes)
    if propensity is None:
        return features_df.select(*output_cols, *map(expr, _NULL_MATCH_COLUMNS))

    products = checkpoint(
        features_df.select(*output_cols, propensity.alias("propensity"))
    )
    is_cmr = col("has_cmr") == 1
    matched_df = skew_aware_join(
        products, _match_nearest_controls(products), ["propensity"]
    ).select(
        *products.columns,
        *(
            when(is_cmr, col(name)).alias(name)
            for name in ("match_count", "matched_rating")
        ),
    )
    observation = Observation()
    mean_effect = avg(col(LABEL) - col("matched_rating")).alias("lead")
    matched_df = checkpoint(matched_df.observe(observation, mean_effect))
    return matched_df.withColumn("cmr_effect", lit(observation.get["lead"]))


def fit_propensity(features_df: DataFrame, codes: CategoryCodes) -> Column | None:
    """Return the probability of ``has_cmr`` given log price, type and brand; None if it is constant.

    Fits a logistic regression that minimizes total log loss plus half the sum of squared weights.
    Duplicate inputs are aggregated into one weighted row, so each iteration scans few rows.
    """
    cardinalities = {
        "product_type_encoded": len(codes.types),
        "brand_encoded": len(codes.brands),
    }
    feature_exprs = [
        "log_price",
        *(
            f"double({c} = {n})"
            for c, size in cardinalities.items()
            for n in range(size)
        ),
    ]
    feature_array = expr(f"array({', '.join(feature_exprs)})")
    observation = Observation()
    has_both_classes = (F.min("has_cmr") < F.max("has_cmr")).alias("varies")
    weighted_df = features_df.groupBy("log_price", *cardinalities, "has_cmr").count()
    weighted_df = checkpoint(
        weighted_df.observe(
            observation, F.sum("count").alias("products"), has_both_classes
        )
    )
    if not observation.get["varies"]:
        return None

    model = LogisticRegression(
        labelCol="has_cmr",
        weightCol="count",
        regParam=1 / observation.get["products"],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    ).fit(weighted_df.withColumn("features", array_to_vector(feature_array)))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"The propensity model needs over {MAX_ITERATIONS} iterations"
        )
    terms = zip_with(
        feature_array, lit(model.coefficients.toArray()), lambda x, weight: x * weight
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, x: acc + x))
    )


def _match_nearest_controls(products: DataFrame) -> DataFrame:
    """Return the count and mean rating of the nearest non-CMR controls per distinct propensity.

    Scores that have controls are ranked in order. Every score then falls between two consecutive
    ranks, so its two candidate neighbors can be found with equi-joins.
    """
    is_control = col("has_cmr") == 0
    score_stats = products.groupBy("propensity").agg(
        count("*").alias("group_size"),
        count_if(is_control).alias("controls"),
        F.sum(when(is_control, col(LABEL))).alias("ratings"),
        F.max(is_control.cast("int")).alias("has_controls"),
        lit(0).alias("whole"),
    )
    score_stats = checkpoint(
        with_running_total(score_stats, ["whole"], ["propensity"], "has_controls")
    )

    def get_candidates(side: str, rank_offset: int) -> DataFrame:
        return score_stats.filter("controls > 0").selectExpr(
            f"weight_before + {rank_offset} AS weight_before",
            f"struct(propensity, controls, ratings) AS {side}",
        )

    distances = {
        side: expr(f"abs({side}.propensity - propensity)")
        for side in ("below", "above")
    }

    def sum_nearest(field: str) -> Column:
        min_distance = least(*distances.values())
        return sum(
            when(distances[s] == min_distance, col(f"{s}.{field}")).otherwise(0)
            for s in distances
        )

    return (
        score_stats.join(get_candidates("below", 1), "weight_before", "left")
        .join(get_candidates("above", 0), "weight_before", "left")
        .select(
            "propensity",
            "group_size",
            sum_nearest("controls").alias("match_count"),
            (sum_nearest("ratings") / sum_nearest("controls")).alias("matched_rating"),
        )
    )
