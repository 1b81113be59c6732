"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the data directory.

Every stage processes texts without truncation, returns empty output for empty input, and passes all
columns through unchanged, regardless of their names or nulls. Near-duplicate removal also drops
rows with a null id and exact duplicate rows, breaking ties by the smallest id. Null and empty texts
are retained until the mixing stage, which drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formulint.llm.decontamination import drop_contaminated
from formulint.llm.jaccard_join import drop_near_duplicates
from formulint.llm.mixing import mix_sources
from formulint.llm.queries import SHARDS, read, training_labels
from formulint.llm.sharding import assign_shards
from formulint.llm.toxicity import fit_toxicity
from formulint.runtime import new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop toxic documents. Keep empty texts."""
    return fit_toxicity(docs, training_labels(spark, data_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group and drop rows with a null id."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item or have a null id."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to balance the sources, with one row per draw. Drop documents with no words."""
    return mix_sources(docs).rows.select("document.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names."""
    sharded = (
        col("document").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        assign_shards(docs, SHARDS)
        .select(sharded.alias("document"))
        .select("document.*")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage writes Parquet to a new directory named after it under ``out_dir``, and the next
    stage reads it back, so losing an executor recomputes at most part of one stage.
    """
    run_dir = out_dir or new_run_folder(spark)
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
