"""Rating model persistence and scoring of candidate products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from formulint.functions.constants import double_array, double_literal, string_array
from formulint.models.features import (
    PREDICTION,
    CategoryCodes,
    has_usable_price,
    with_features,
)
from formulint.models.linear import LinearFit, Scaling
from formulint.sources.stored import StoredTable


@dataclass(frozen=True)
class RatingModel:
    """Category encodings and a linear fit for predicting ratings. ``fit`` is None if untrained."""

    codes: CategoryCodes
    fit: LinearFit | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table, atomically replacing any existing model."""
        columns = {
            "types": string_array(self.codes.types),
            "brands": string_array(self.codes.brands),
        }
        if self.fit is not None:
            columns |= {
                "features": string_array(self.fit.scaling.features),
                "centres": double_array(self.fit.scaling.centres),
                "scales": double_array(self.fit.scaling.scales),
                "intercept": double_literal(self.fit.intercept),
                "weights": double_array(self.fit.weights),
            }
        df = spark.sql(
            "SELECT " + ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
        )
        StoredTable(spark, path).replace(df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a model written by ``save``."""
        row = StoredTable(spark, path).read().first()
        codes = CategoryCodes(tuple(row.types), tuple(row.brands))
        if "weights" not in row:
            return cls(codes, None)
        scaling = Scaling(tuple(row.features), row.centres, row.scales)
        return cls(codes, LinearFit(scaling, row.intercept, row.weights))

    def predict(self, candidates: DataFrame) -> DataFrame:
        """Return one row per candidate, with an unclipped predicted rating if its status is ``ok``.

        The other statuses are ``bad_input`` and ``unknown_type``. Unknown brands are scored as
        ``Other``. This is a plain projection, so it also works on streaming DataFrames.
        """
        scored_df = self._with_prediction(self._checked(candidates))
        return scored_df.select("candidate_id", "status", "brand_used", PREDICTION)

    def price_curves(
        self,
        candidates: DataFrame,
        lowest: float = 10,
        highest: float = 150,
        steps: int = 50,
    ) -> DataFrame:
        """Predict each valid candidate's rating at evenly spaced prices, endpoints included."""
        valid_df = self._checked(candidates).filter(col("status") == "ok")
        grid_df = valid_df.withColumn("step_no", explode(sequence(lit(1), lit(steps))))
        price = lowest + (highest - lowest) * (col("step_no") - 1) / max(steps - 1, 1)
        scored_df = self._with_prediction(grid_df.withColumn("price_usd", price))
        return scored_df.select("candidate_id", "step_no", "price_usd", PREDICTION)

    def _checked(self, candidates: DataFrame) -> DataFrame:
        restricted = col("planned_restricted_count")
        cmr = col("planned_cmr_count")
        is_valid = has_usable_price() & (restricted >= 0) & (cmr >= 0)
        type_status = when(self.codes.type_code().isNull(), "unknown_type").otherwise(
            "ok"
        )
        return candidates.select(
            "candidate_id",
            when(is_valid, type_status).otherwise("bad_input").alias("status"),
            self.codes.pooled_brand().alias("brand_used"),
            "price_usd",
            restricted.alias("restricted_ingredient_count"),
            cmr.alias("cmr_count"),
            "product_type",
            "brand_name",
        )

    def _with_prediction(self, validated_df: DataFrame) -> DataFrame:
        prediction = self.fit.prediction() if self.fit else lit(None).cast("double")
        features_df = with_features(validated_df, self.codes)
        return features_df.withColumn(
            PREDICTION, when(col("status") == "ok", prediction)
        )
