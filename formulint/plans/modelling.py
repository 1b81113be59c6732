"""Train, evaluate and apply the rating models on catalog A's screened products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formulint.models import evaluation, features, propensity
from formulint.models.features import FEATURES, LABEL
from formulint.models.scoring import RatingModel
from formulint.models.training import MODELS, SELECTED_MODEL, Experiment
from formulint.operators.catalogs import A
from formulint.plans.folders import Inputs, Outputs
from formulint.runtime import map_concurrently, spread
from formulint.sources.schemas import SCORING_INPUT
from formulint.sources.stored import StoredTable


def _build_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment(Inputs(spark, data_dir).products(A))


def train_rating_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train five models on the same split, rank them on the test set and save the linear model."""
    experiment = _build_experiment(spark, data_dir)
    experiment.rating_model().save(spark, Outputs(spark, out_dir).model_path)
    predictions = dict(
        zip(MODELS, map_concurrently(spark, experiment.predictions, MODELS))
    )
    return evaluation.leaderboard(predictions, experiment.table, SELECTED_MODEL)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label encodings for product types and the top 50 brands; other brands share a code."""
    experiment = _build_experiment(spark, data_dir)
    return features.code_table(experiment.products, experiment.codes)


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 features and the rating label for each product usable for modelling."""
    return _build_experiment(spark, data_dir).table.select(
        "product_id", *FEATURES, LABEL
    )


def split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign usable products to a deterministic train/test split of about 80/20."""
    products = (
        Inputs(spark, data_dir).product_attributes(A).filter(features.is_usable())
    )
    return features.with_split(products.select("product_id", LABEL))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all usable products using training set statistics only."""
    scaled = _build_experiment(spark, data_dir).standardized()
    return scaled.select("product_id", "split", *FEATURES, LABEL)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the scaled features and score every product."""
    return _build_experiment(spark, data_dir).predictions("linear")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression (L2 penalty 1) on the scaled features and score every product."""
    return _build_experiment(spark, data_dir).predictions("ridge")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso regression (L1 penalty 0.01) on the scaled features and score every product."""
    return _build_experiment(spark, data_dir).predictions("lasso")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (100 trees, depth 10) and score every product."""
    return _build_experiment(spark, data_dir).predictions("forest")


def fit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees (100 trees, depth 5) and score every product."""
    return _build_experiment(spark, data_dir).predictions("boosting")


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's per-fold error in 10-fold cross-validation on usable products."""
    return evaluation.validate_linear(_build_experiment(spark, data_dir).table)


def compare_linear_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the random forest outperforms the linear model on 10 training set folds."""
    return evaluation.compare_with_forest(_build_experiment(spark, data_dir).training)


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear model's coefficients by their effect on the predicted rating."""
    return evaluation.coefficient_ranking(
        spark, _build_experiment(spark, data_dir).rating_model().fit
    )


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bias, dispersion and extremes of the linear model's test set residuals."""
    summary = evaluation.residual_summary(
        _build_experiment(spark, data_dir).predictions(SELECTED_MODEL)
    )
    return summary.select(lit(SELECTED_MODEL).alias("model"), "*")


def cmr_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of CMR ingredients on rating using propensity score matching.

    The propensity score is the probability of a CMR ingredient given price, type and brand.
    """
    experiment = _build_experiment(spark, data_dir)
    return propensity.estimate_matched_effect(experiment.table, experiment.codes)


def load_or_train_model(inputs: Inputs, outputs: Outputs) -> RatingModel:
    """Load the saved model, training and saving it first if it does not exist."""
    if not StoredTable(inputs.spark, outputs.model_path).exists():
        Experiment(inputs.products(A)).rating_model().save(
            inputs.spark, outputs.model_path
        )
    return RatingModel.load(inputs.spark, outputs.model_path)


def predict_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each candidate product's rating with the saved model, flagging invalid candidates."""
    inputs = Inputs(spark, data_dir)
    return load_or_train_model(inputs, Outputs(spark, out_dir)).predict(
        inputs.table(SCORING_INPUT)
    )


def price_sensitivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each valid candidate product's rating at 50 price points from $10 to $150."""
    inputs = Inputs(spark, data_dir)
    candidates = spread(inputs.table(SCORING_INPUT), "candidate_id")
    return load_or_train_model(inputs, Outputs(spark, out_dir)).price_curves(candidates)
