"""Training of the five rating models on a shared train/test split."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from formulint.models import features, linear, trees
from formulint.models.features import FEATURES, LABEL, PREDICTION
from formulint.models.scoring import RatingModel
from formulint.runtime import checkpoint

LINEAR_MODELS = {
    "linear": linear.least_squares,
    "ridge": linear.ridge,
    "lasso": linear.lasso,
}
TREE_MODELS = {"forest": trees.fit_forest, "boosting": trees.fit_boosting}
MODELS = (*LINEAR_MODELS, *TREE_MODELS)

# This model is saved and used for scoring regardless of rank, as it is fast and interpretable.
SELECTED_MODEL = "linear"


class Experiment:
    """Usable products from screened catalog A, encoded and split for training.

    If the training set is empty, no model is fitted and scaled features and predictions are null.
    """

    def __init__(self, products_a: DataFrame) -> None:
        self.products = checkpoint(features.select_usable_products(products_a))
        self.codes = features.CategoryCodes.fit(self.products)
        self.table = features.with_split(
            features.with_features(self.products, self.codes)
        )
        self.training = self.table.filter(features.is_training())

    @cached_property
    def moments(self) -> linear.Moments | None:
        """Training set moments, shared by feature scaling and all linear models."""
        return linear.compute_moments(self.training)

    def standardized(self) -> DataFrame:
        """Return ``table`` with each feature scaled by its training mean and standard deviation."""
        if self.moments is None:
            return self.table.withColumns(
                dict.fromkeys(FEATURES, lit(None).cast("double"))
            )
        return linear.Scaling.fit(self.moments).apply(self.table)

    def predictions(self, model_name: str) -> DataFrame:
        """Train one of ``MODELS`` and score every product in the training and test sets."""
        if self.moments is None:
            scored_df = self.table.withColumn(PREDICTION, lit(None).cast("double"))
        elif model_name in LINEAR_MODELS:
            fit = LINEAR_MODELS[model_name](self.moments)
            scored_df = self.table.withColumn(PREDICTION, fit.prediction())
        else:
            scored_df = TREE_MODELS[model_name](self.training).transform(self.table)
        return scored_df.select("product_id", "split", LABEL, PREDICTION)

    def rating_model(self) -> RatingModel:
        """Fit the selected model and bundle it with its category encodings and feature scaling."""
        fit = LINEAR_MODELS[SELECTED_MODEL](self.moments) if self.moments else None
        return RatingModel(self.codes, fit)
