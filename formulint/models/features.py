"""Feature engineering: product filtering, category encoding, train/test split and folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    lit,
    md5,
    substring,
    when,
)

from formulint.functions.constants import string_array
from formulint.functions.numbers import is_finite
from formulint.operators.ordering import NumberedRows, with_position
from formulint.operators.screening import COUNT_COLUMNS
from formulint.operators.statistics import top_values

LABEL = "rating"
PREDICTION = "predicted_rating"
SEED = 42
TEST_FRACTION = 0.2
MAX_ENCODED_BRANDS = 50
OTHER_BRAND = "Other"
MAX_PRODUCT_TYPES = 1_000

# The features in model order, as SQL expressions over a product's price, counts and category codes.
FEATURE_FORMULAS = {
    "price_usd": "price",
    "log_price": "log1p(price)",
    "price_per_restricted": "try_divide(price, restricted + 1)",
    "restricted_ingredient_count": "restricted",
    "cmr_count": "cmr",
    "has_restricted_ingredient": "double(restricted > 0)",
    "has_cmr": "double(cmr > 0)",
    "risk_density": "try_divide(restricted, restricted + 10)",
    "cmr_ratio": "try_divide(cmr, restricted + 1)",
    "product_type_encoded": "type_code",
    "brand_encoded": "brand_code",
    "price_x_restricted": "price * restricted",
    "price_x_type": "price * type_code",
}
FEATURES = tuple(FEATURE_FORMULAS)


def has_usable_price() -> Column:
    """True where the price is finite and non-negative."""
    return is_finite("price_usd") & (col("price_usd") >= 0)


def is_usable() -> Column:
    """True for products with a finite rating and a usable price."""
    return is_finite(LABEL) & has_usable_price()


def select_usable_products(products_a: DataFrame) -> DataFrame:
    """Filter to usable products and select the columns the models need."""
    return products_a.filter(is_usable()).select(
        "product_id", "brand_name", "product_type", "price_usd", *COUNT_COLUMNS, LABEL
    )


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoding of product types and brands. Each code is an index into a sorted tuple."""

    types: tuple[str, ...]
    brands: tuple[str, ...]

    @classmethod
    def fit(
        cls, products: DataFrame, coded_brands: int = MAX_ENCODED_BRANDS
    ) -> CategoryCodes:
        """Assign codes to every type and the most frequent brands, plus ``Other`` for the rest."""
        types = top_values(products, "product_type", MAX_PRODUCT_TYPES + 1)
        brands = top_values(products, "brand_name", coded_brands)
        rows = types.unionByName(brands, allowMissingColumns=True).collect()
        type_names = {row.product_type for row in rows} - {None}
        if len(type_names) > MAX_PRODUCT_TYPES:
            raise ValueError(
                f"More than {MAX_PRODUCT_TYPES} product types cannot be coded"
            )
        brand_names = {row.brand_name for row in rows} - {None} | {OTHER_BRAND}
        return cls(tuple(sorted(type_names)), tuple(sorted(brand_names)))

    def type_code(self) -> Column:
        """Encode ``product_type``, returning null for unseen types."""
        return _encode_category(self.types, "product_type")

    def brand_code(self) -> Column:
        """Encode ``brand_name``, falling back to the code for ``Other``."""
        return coalesce(
            _encode_category(self.brands, "brand_name"),
            lit(self.brands.index(OTHER_BRAND)),
        )

    def pooled_brand(self) -> Column:
        """Return ``brand_name`` if it has its own code, otherwise ``Other``."""
        is_encoded = _encode_category(self.brands, "brand_name").isNotNull()
        return when(is_encoded, col("brand_name")).otherwise(OTHER_BRAND)


def _encode_category(categories: tuple[str, ...], column: str) -> Column:
    return expr(
        f"int(nullif(array_position({string_array(categories)}, {column}), 0) - 1)"
    )


def code_table(products: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Build a lookup table of ``feature``, ``category`` and ``code``, with product counts."""
    encoded_df = products.select(
        "product_type",
        codes.type_code().alias("type_code"),
        codes.pooled_brand().alias("brand"),
        codes.brand_code().alias("brand_code"),
    ).selectExpr(
        "stack(2, 'product_type', product_type, type_code, 'brand', brand, brand_code)"
        " AS (feature, category, code)",
        "1 AS products",
    )
    other_brand_row = ("brand", OTHER_BRAND, codes.brands.index(OTHER_BRAND), 0)
    placeholder_df = products.sparkSession.range(0, 1, numPartitions=1).select(
        *map(lit, other_brand_row)
    )
    return (
        encoded_df.union(placeholder_df)
        .groupBy("feature", "category", "code")
        .agg(F.sum("products").alias("product_count"))
    )


def with_features(products: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Transform price, counts, type and brand into ``FEATURES``, keeping all other columns."""
    inputs = {
        "price": col("price_usd"),
        "restricted": col("restricted_ingredient_count"),
        "cmr": col("cmr_count"),
        "type_code": codes.type_code(),
        "brand_code": codes.brand_code(),
    }
    replaced_cols = (*FEATURES, "product_type", "brand_name")
    passthrough_cols = [name for name in products.columns if name not in replaced_cols]
    return products.select(
        *passthrough_cols,
        *(column.cast("double").alias(name) for name, column in inputs.items()),
    ).selectExpr(
        *passthrough_cols,
        *(f"{formula} AS {name}" for name, formula in FEATURE_FORMULAS.items()),
    )


def hash_uniform(key: str, seed: int | str = SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the key and seed.

    Unlike ``rand`` and ``randomSplit``, it is deterministic across repartitioning and task retries.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key)))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 16**8


def with_split(
    df: DataFrame,
    key: str = "product_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``). Assignments stay stable as the catalog grows."""
    return df.withColumn(
        "split",
        when(hash_uniform(key, seed) < test_fraction, "test").otherwise("train"),
    )


def is_training() -> Column:
    """True for rows that ``with_split`` assigned to the training set."""
    return col("split") == "train"


def with_folds(df: DataFrame, order_by: list[Column | str], folds: int) -> NumberedRows:
    """Add a 1-based ``fold_no`` by splitting sorted rows into contiguous folds, largest first."""
    numbered_df, row_count = with_position(df, order_by)
    fold_size, remainder = divmod(row_count, folds)
    fold_expr = f"greatest(position div {fold_size + 1}, (position - {remainder}) div {max(fold_size, 1)})"
    return NumberedRows(
        numbered_df.withColumn("fold_no", expr(f"int({fold_expr} + 1)")).drop(
            "position"
        ),
        row_count,
    )
