"""Test CSV, stored table and database round trips, and recovery from failed writes."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id

from formulint.sources import csv_files, schemas, tables
from formulint.sources.database import Database
from formulint.sources.stored import AppendTable, StoredTable, UpsertTable
from tests.helpers import assert_rows_equal, read_csv_records, make_df

NOTES_SCHEMA = schemas.build_schema(
    text=schemas.TEXT, row_id=schemas.LONG, share=schemas.DOUBLE
)
COUNTS_SCHEMA = schemas.build_schema(key=schemas.TEXT, n=schemas.LONG)

CATALOG_B_HEADER = "Label,Brand,Name,Price,Rank,Ingredients\n"

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    " pad ",
    "\t",
    "#first",
    "null",
]
EDGE_CASE_TEXTS += [
    "two\nlines",
    "cr\rlf\r\nend",
    "\n",
    "é草😀",
    "\ufeffmark",
    "",
    None,
]


@pytest.fixture
def notes(spark):
    shares = [0.1 + 0.2, 1e-7, 1e21, None] * 5
    return make_df(
        spark,
        NOTES_SCHEMA,
        [{"text": t, "share": s} for t, s in zip(EDGE_CASE_TEXTS, shares)],
    )


def test_csv_round_trip_is_lossless(spark, notes, tmp_path):
    assert csv_files.write_csv(notes.repartition(3), str(tmp_path / "out")) == len(
        EDGE_CASE_TEXTS
    )
    assert_rows_equal(
        csv_files.read_csv(
            spark, str(tmp_path / "out"), NOTES_SCHEMA, keep_empty_text=True
        ),
        notes,
    )
    texts = [record["text"] for record in read_csv_records(tmp_path / "out")]
    assert sorted(texts) == sorted(text or "" for text in EDGE_CASE_TEXTS)


@pytest.mark.parametrize("write", [csv_files.write_csv, csv_files.write_dashboard_csv])
def test_csv_writers_overwrite_previous_output_but_not_unrelated_files(
    notes, tmp_path, write
):
    for df in (notes, notes.limit(1)):
        write(df, str(tmp_path / "out"))
    assert len(read_csv_records(tmp_path / "out")) == 1

    (tmp_path / "minutes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "minutes.txt"):
        with pytest.raises(FileExistsError):
            write(notes, str(path))
    assert (tmp_path / "minutes.txt").read_text() == "keep me"


def test_read_csv_splits_file_and_infers_schema_when_multiline_is_disabled(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    (tmp_path / "long.csv").write_text(
        "key,n\n" + "".join(f"k,{n}\n" for n in range(1000))
    )
    df = csv_files.read_csv(spark, str(tmp_path), infer_types=True, multi_line=False)
    assert df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, [("k", n) for n in range(1000)])


def test_read_csv_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("n,key\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, str(tmp_path), COUNTS_SCHEMA).collect()


@pytest.mark.parametrize("shuffled", [True, False])
@pytest.mark.parametrize("kept", ["true", "row_id = 7", "row_id < 0"])
def test_dashboard_part_files_have_bom_header_and_quoted_fields(
    spark, notes, tmp_path, monkeypatch, kept, shuffled
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 3)
    df = notes.filter(kept)
    output_dir = tmp_path / "out"
    csv_files.write_dashboard_csv(
        df.repartition(4, "row_id") if shuffled else df, str(output_dir)
    )

    part_files = list(output_dir.glob("part-*"))
    assert {part_file.suffix for part_file in part_files} == {".csv"}
    for part_file in part_files:
        text = part_file.read_bytes().decode()
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        quoted_lines = [
            ",".join('"' + f.replace('"', '""') + '"' for f in row)
            for row in [header, *records]
        ]
        assert header == NOTES_SCHEMA.names
        assert text == "\ufeff" + "\n".join(quoted_lines) + "\n"
    expected_df = df.withColumn("text", nullif("text", lit("")))
    assert_rows_equal(
        csv_files.read_csv(spark, str(output_dir), NOTES_SCHEMA), expected_df
    )


def test_snapshots_are_timestamped_immutable_and_skipped_when_empty(notes, tmp_path):
    noon = datetime(2025, 3, 1, 12)
    evening = datetime(2025, 3, 1, 18, 5, 9)

    def write_snapshot(df, run_time):
        return csv_files.write_snapshot(df, str(tmp_path), "notes", run_time)

    assert write_snapshot(notes.limit(0), noon) == (None, 0)
    assert not list(tmp_path.iterdir())
    assert write_snapshot(notes, noon) == (
        "notes_20250301_120000",
        len(EDGE_CASE_TEXTS),
    )
    assert write_snapshot(notes.limit(2), evening) == ("notes_20250301_180509", 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_snapshot(notes.limit(1), noon)
    assert len(read_csv_records(tmp_path / "notes_20250301_120000")) == len(
        EDGE_CASE_TEXTS
    )


def test_supplier_csv_is_conformed_to_schema_and_assigned_row_ids(spark, tmp_path):
    input_dir = tmp_path / "catalog_b_raw.csv"
    input_dir.mkdir()
    header = "\ufeffBrand,Label,Dry,Name,Price,Rank,Ingredients\n"
    (input_dir / "1.csv").write_text(
        header + 'X,Gel,1,One,5,4.5,"a,\nb"\n', encoding="utf-8"
    )
    (input_dir / "2.csv").write_text(
        header + "Y,,0,Two,ask,,c\nZ,,0,Three,7,1,d\n" * 2, encoding="utf-8"
    )
    product_two = (None, "Y", "Two", None, None, "c")
    product_three = (None, "Z", "Three", 7, 1.0, "d")
    assert_rows_equal(
        tables.read_table(spark, str(tmp_path), schemas.CATALOG_B),
        [
            (1, "Gel", "X", "One", 5, 4.5, "a,\nb"),
            (2, *product_two),
            (3, *product_three),
            (4, *product_two),
            (5, *product_three),
        ],
    )


@pytest.mark.parametrize("record", ["X,B,M,12,4,Water, Zeta", "X,B,M,12"])
def test_read_table_rejects_record_with_wrong_field_count(spark, tmp_path, record):
    (tmp_path / "catalog_b_raw.csv").write_text(f"{CATALOG_B_HEADER}{record}\n")
    with pytest.raises(Exception, match="MALFORMED.*X,B,M,12"):
        tables.read_table(spark, str(tmp_path), schemas.CATALOG_B).select(
            "brand"
        ).collect()


def test_read_table_casts_integral_decimals_and_logs_cast_failure_count(
    spark, tmp_path, caplog
):
    lines = "".join(
        f"X,B,M,{price},4,Water\n" for price in ("12.0", "1e2", "12.5", "ask", "")
    )
    (tmp_path / "catalog_b_raw.csv").write_text(CATALOG_B_HEADER + lines)
    prices_df = tables.read_table(spark, str(tmp_path), schemas.CATALOG_B).select(
        "row_id", "price"
    )
    assert_rows_equal(prices_df, enumerate([12, 100, None, None, None], start=1))
    assert "2 values of price do not fit" in caplog.text


def test_row_ids_follow_file_order_across_input_splits(spark, configure, tmp_path):
    configure(tables.MULTI_LINE_SETTING, "false")
    configure("spark.sql.files.maxPartitionBytes", "2k")
    lines = "".join(f"X,B,M,{number},4,Water\n" for number in range(1, 1001))
    (tmp_path / "catalog_b_raw.csv").write_text(CATALOG_B_HEADER + lines)
    df = tables.read_table(spark, str(tmp_path), schemas.CATALOG_B).select(
        "row_id", "price"
    )
    assert_rows_equal(df, [(number, number) for number in range(1, 1001)])


def test_only_optional_columns_may_be_missing(spark):
    raw_df = make_df(spark, schemas.CATALOG_A, [{}])
    assert (
        tables.conform(raw_df.drop("is_new"), schemas.CATALOG_A).dtypes == raw_df.dtypes
    )
    with pytest.raises(tables.MissingColumnsError, match="ingredients"):
        tables.conform(raw_df.drop("ingredients"), schemas.CATALOG_A)


def counts(spark, **counts_by_key):
    return make_df(
        spark, COUNTS_SCHEMA, [{"key": key, "n": n} for key, n in counts_by_key.items()]
    )


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, possibly after other tasks have written output."""
    return spark.range(0, 8, 1, 4).selectExpr(
        "string(id) AS key", "IF(id = 7, raise_error('stopped halfway'), id) AS n"
    )


def test_stored_table_replace_is_atomic_and_supports_self_overwrite(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(counts(spark, a=1))
    for _ in range(3):
        with pytest.raises(Exception, match="stopped halfway"):
            table.replace(make_failing_df(spark))
        table.replace(table.read().withColumn("n", col("n") * 2))
    assert_rows_equal(StoredTable(spark, str(tmp_path)).read(), [("a", 8)])
    assert len(list(tmp_path.iterdir())) == 2


def test_append_table_ignores_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(counts(spark, a=batch_id), batch_id)
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_small_batches_do_not_rewrite_large_upsert_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, max_pending=1)
    table.upsert(spark.range(20_000).selectExpr("md5(string(id)) AS key", "0L AS n"), 0)
    for batch_id in range(1, 7):
        table.upsert(counts(spark, every=1), batch_id)
    assert [marker.name for marker in tmp_path.glob("copy-*/_version/[0-9]*")] == ["1"]
    assert_rows_equal(table.read().agg(count("*"), F.sum("n")), [(20_001, 6)])


def test_upsert_table_applies_batches_exactly_once_across_failures_and_compaction(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, max_pending=2)
    assert table.read().isEmpty()
    for batch_id in range(7):
        with pytest.raises(Exception, match="stopped halfway"):
            table.upsert(make_failing_df(spark), batch_id)
        for _ in range(2):
            table.upsert(counts(spark, every=1, **{f"only{batch_id}": 5}), batch_id)
        per_batch_rows = [
            (f"only{committed_id}", 5) for committed_id in range(batch_id + 1)
        ]
        assert_rows_equal(table.read(), [("every", batch_id + 1), *per_batch_rows])
    assert len(list(tmp_path.iterdir())) == 4
    with pytest.raises(ValueError, match="ahead of its stream"):
        table.upsert(counts(spark, every=1), 0)


def test_database_round_trip_preserves_text_numbers_and_nulls(spark, notes):
    database = Database.embedded(spark, "round_trip")
    df = notes.union(
        make_df(spark, NOTES_SCHEMA, [{"row_id": 99, "text": "long " * 20_000}])
    )
    for _ in range(2):
        database.replace_table(df.repartition(3), "notes")
    partitioned_df = database.read_table(spark, "notes", split_on="row_id")
    assert partitioned_df.rdd.getNumPartitions() == database.connections
    assert_rows_equal(partitioned_df, df)
    assert_rows_equal(
        database.read_query(spark, 'SELECT "row_id" FROM notes WHERE "row_id" > 50'),
        [(99,)],
    )


def test_jdbc_read_balances_partitions_on_skewed_column(spark):
    database = Database.embedded(spark, "skewed")
    database.replace_table(
        spark.range(2000).selectExpr("5 - 4 * pow(id / 2000, 3) AS rating"), "t"
    )
    partition_counts_df = (
        database.read_table(spark, "t", "rating").groupBy(spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_counts_df.collect()] == pytest.approx(
        [250] * 8, abs=30
    )


def test_database_loads_jdbc_settings_and_omits_password_from_repr(spark, configure):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    configure("spark.formulint.jdbc.url", "jdbc:mysql://db.example/shop")
    configure("spark.formulint.jdbc.password", "not-a-real-password")
    configure("spark.formulint.jdbc.connections", "3")
    database = Database.from_settings(spark)
    assert database == Database(
        "jdbc:mysql://db.example/shop", {"password": "not-a-real-password"}, 3
    )
    assert "password" not in repr(database)


def test_stored_table_read_does_not_trigger_spark_job(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(
        spark.range(2).selectExpr("id AS `größe`", "array(struct('é' AS a)) AS nested")
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    job_ids_before = set(get_job_ids())
    df = table.read()
    listener_bus.waitUntilEmpty()
    assert set(get_job_ids()) <= job_ids_before
    assert df.schema == spark.read.parquet(*df.inputFiles()).schema
    assert sorted(df.collect()) == [(0, [("é",)]), (1, [("é",)])]
