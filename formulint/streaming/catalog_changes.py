"""Streaming jobs that screen catalog A updates. The watchlist is read when a job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import DateType

from formulint.functions.numbers import flag_positive, percent
from formulint.operators import updates
from formulint.operators.catalogs import listings_a
from formulint.operators.screening import COUNT_COLUMNS, count_hits
from formulint.plans.folders import Inputs, Outputs
from formulint.runtime import spread
from formulint.sources.schemas import (
    CATALOG_A_UPDATES,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from formulint.sources.stored import AppendTable, UpsertTable
from formulint.sources.tables import read_stream
from formulint.streaming.deliveries import deduplicate_stream
from formulint.streaming.job import FILES_PER_BATCH, StreamJob

ALERTS_SCHEMA = build_schema(
    update_id=LONG,
    ingredient=TEXT,
    product_id=TEXT,
    brand_name=TEXT,
    product_type=TEXT,
    occurrence_count=LONG,
)

_RESULT_FIELDS = {
    "brand_name": TEXT,
    "product_type": TEXT,
    "price_usd": DOUBLE,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
}
PRODUCT_STATE_SCHEMA = build_schema(
    product_id=TEXT, changed_at=TIMESTAMP, update_id=LONG, state=TEXT, **_RESULT_FIELDS
)

REJECTED_UPDATES_SCHEMA = build_schema(
    **{field.name: field.dataType for field in CATALOG_A_UPDATES.schema}, reason=TEXT
)

_DAILY_KEY_FIELDS = {"change_date": DateType(), "product_type": TEXT}
_DAILY_COUNT_FIELDS = {
    "update_count": LONG,
    "restricted_updates": LONG,
    "cmr_updates": LONG,
}
DAILY_RISK_SCHEMA = build_schema(**_DAILY_KEY_FIELDS, **_DAILY_COUNT_FIELDS)


def stream_cmr_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each CMR ingredient in every new or changed listing."""
    return cmr_alerts_job(Inputs(spark, data_dir), Outputs(spark, out_dir)).catch_up()


def stream_product_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest screening result for every changed product."""
    return product_state_job(
        Inputs(spark, data_dir), Outputs(spark, out_dir)
    ).catch_up()


def stream_daily_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count incoming listings with restricted or CMR ingredients by day and product type."""
    return daily_risk_job(Inputs(spark, data_dir), Outputs(spark, out_dir)).catch_up()


def _read_deduplicated_listings(
    inputs: Inputs, files_per_batch: int, *columns: str
) -> DataFrame:
    """Stream valid upserts as listings, parsed and pruned before deduplicating on ``update_id``."""
    updates_df = read_stream(
        inputs.spark, inputs.data_dir, CATALOG_A_UPDATES, files_per_batch
    )
    listings_df = listings_a(
        updates_df.filter(updates.is_valid_upsert()),
        carried=["update_id", "changed_at"],
    )
    pruned_df = inputs.matcher.narrow(listings_df).select(
        "update_id", "ingredients", *columns
    )
    return deduplicate_stream(pruned_df, ["update_id"])


def cmr_alerts_job(
    inputs: Inputs, outputs: Outputs, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Build a job that appends one alert per update and CMR ingredient, never retracting any."""
    job_dir = outputs.path("cmr_alerts")
    matcher = inputs.matcher
    table = AppendTable(inputs.spark, f"{job_dir}/table", ALERTS_SCHEMA)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits_df = matcher.find_hits(batch_df, ["update_id"])
        exploded_df = hits_df.withColumn(
            "ingredient", explode(array_distinct("cmr_hits"))
        )
        occurrences = array_size(
            F.filter("cmr_hits", lambda hit: hit == col("ingredient"))
        )
        alerts_df = exploded_df.withColumn("occurrence_count", occurrences.cast("long"))
        table.append(alerts_df.select(ALERTS_SCHEMA.names), batch_id)

    listings_df = _read_deduplicated_listings(
        inputs, files_per_batch, "product_id", "brand_name", "product_type"
    )
    return StreamJob(listings_df, store_batch, table.read, job_dir)


def product_state_job(
    inputs: Inputs, outputs: Outputs, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Build a job that upserts each product's latest change and quarantines invalid updates.

    A deleted product keeps a tombstone row, so a late-arriving older change cannot restore it.
    Keeping the latest row is idempotent, so no deduplication state is needed.
    """
    spark = inputs.spark
    job_dir = outputs.path("product_state")
    matcher = inputs.matcher
    table = UpsertTable(
        spark, f"{job_dir}/table", PRODUCT_STATE_SCHEMA, updates.latest_per_product
    )
    rejected_table = AppendTable(spark, f"{job_dir}/rejected", REJECTED_UPDATES_SCHEMA)
    is_screened = col("state") == "screened"
    result_columns = {name: when(is_screened, col(name)) for name in _RESULT_FIELDS}

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.append(updates.get_rejected_updates(batch_df), batch_id)
        results_df = updates.screen_each(spread(batch_df), matcher)
        table.upsert(results_df.withColumns(result_columns), batch_id)

    updates_df = read_stream(spark, inputs.data_dir, CATALOG_A_UPDATES, files_per_batch)
    return StreamJob(
        updates_df, store_batch, lambda: table.read().drop("changed_at"), job_dir
    )


def daily_risk_job(
    inputs: Inputs, outputs: Outputs, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Build a job that counts each update once by UTC event date, however late it arrives."""
    job_dir = outputs.path("daily_risk")
    matcher = inputs.matcher
    table = UpsertTable(
        inputs.spark, f"{job_dir}/table", DAILY_RISK_SCHEMA, _aggregate_daily_counts
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = count_hits(batch_df, matcher, ["update_id"]).select(
            expr("date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)))"),
            "product_type",
            lit(1).cast("long"),
            *(flag_positive(column).cast("long") for column in COUNT_COLUMNS),
        )
        table.upsert(increments_df.toDF(*DAILY_RISK_SCHEMA.names), batch_id)

    def read_result() -> DataFrame:
        restricted_pct = percent(col("restricted_updates"), col("update_count"))
        return table.read().withColumn("restricted_pct", restricted_pct)

    listings_df = _read_deduplicated_listings(
        inputs, files_per_batch, "changed_at", "product_type"
    )
    return StreamJob(listings_df, store_batch, read_result, job_dir)


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAILY_KEY_FIELDS).agg(
        *(F.sum(name).alias(name) for name in _DAILY_COUNT_FIELDS)
    )
