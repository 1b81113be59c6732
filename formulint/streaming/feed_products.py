"""Streaming ingestion of product feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from formulint.plans.folders import Inputs, Outputs
from formulint.sources import feed
from formulint.sources.schemas import (
    FEED_PAGES,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from formulint.sources.stored import UpsertTable
from formulint.sources.tables import read_stream
from formulint.streaming.deliveries import deduplicate_stream
from formulint.streaming.job import FILES_PER_BATCH, StreamJob

# Sort key for records with the same barcode; the latest record sorts last.
_RECENCY_FIELDS = {
    "fetched_at": TIMESTAMP,
    "feed_id": LONG,
    "page_no": INT,
    "product_no": INT,
}
_CONTENT_FIELDS = {
    name: TEXT for name in feed.PRODUCT_FIELDS.values() if name != "barcode"
}
BARCODES_SCHEMA = build_schema(
    barcode=TEXT, sighting_count=LONG, **_RECENCY_FIELDS, **_CONTENT_FIELDS
)


def stream_feed_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record and occurrence count for every barcode in the feed."""
    return feed_products_job(
        Inputs(spark, data_dir), Outputs(spark, out_dir)
    ).catch_up()


def feed_products_job(
    inputs: Inputs, outputs: Outputs, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Build a job that upserts products by barcode, skipping duplicate, failed and invalid pages."""
    job_dir = outputs.path("feed_products")
    table = UpsertTable(
        inputs.spark, f"{job_dir}/table", BARCODES_SCHEMA, _merge_by_barcode
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        products_df = feed.explode_products(batch_df, "fetched_at")
        valid_df = products_df.filter(col("barcode") != "")
        table.upsert(
            valid_df.withColumn("sighting_count", lit(1).cast("long")), batch_id
        )

    pages_df = read_stream(inputs.spark, inputs.data_dir, FEED_PAGES, files_per_batch)
    parsed_df = feed.parse_pages(pages_df.filter(col("fetch_status") == "ok"))
    deduped_df = deduplicate_stream(
        parsed_df.drop("fetch_status", "product_count"), feed.PAGE_KEY
    )
    return StreamJob(
        deduped_df,
        store_batch,
        lambda: table.read().drop("fetched_at", "product_no"),
        job_dir,
    )


def _merge_by_barcode(sightings: DataFrame) -> DataFrame:
    latest = max_by(
        struct(*_RECENCY_FIELDS, *_CONTENT_FIELDS), struct(*_RECENCY_FIELDS)
    )
    return (
        sightings.groupBy("barcode")
        .agg(F.sum("sighting_count").alias("sighting_count"), latest.alias("newest"))
        .select("barcode", "sighting_count", "newest.*")
    )
