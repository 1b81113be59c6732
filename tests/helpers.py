"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formulint import sql_definitions
from formulint.commands import COMMANDS
from formulint.sources.schemas import PRODUCT_TABLES, InputTable


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, except ``row_id``, which counts from 1."""
    numbered_rows = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    table_or_schema: InputTable | StructType,
    rows: Iterable[Mapping],
) -> DataFrame:
    schema = (
        table_or_schema.schema
        if isinstance(table_or_schema, InputTable)
        else table_or_schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_products_df(
    spark: SparkSession, catalog: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame of screened products, with defaults for omitted keys, counts and flags."""

    def with_defaults(index: int, row: Mapping) -> dict:
        cmr_count = row.get("cmr_count", 0)
        restricted_count = row.get("restricted_ingredient_count", cmr_count)
        return {
            "product_id": f"P{index:04}",
            "product_name": f"Product {index:04}",
            "brand": "Brand",
            "restricted_ingredient_count": restricted_count,
            "cmr_count": cmr_count,
            "has_restricted_ingredient": int(restricted_count > 0),
            "has_cmr": int(cmr_count > 0),
            **row,
        }

    products = [with_defaults(index, row) for index, row in enumerate(rows)]
    return make_df(spark, PRODUCT_TABLES[f"products_{catalog}"], products)


def append_input_file(
    data_dir: Path, table: InputTable, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to an input table, so streams never see a partial write."""
    path = data_dir / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, rows), path / "_landing")
    (path / "_landing").rename(path / f"{uuid.uuid4().hex}.parquet")


def read_input_records(data_dir: str | Path, table: InputTable) -> list[dict]:
    """Read an input table as a list of dictionaries, without Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    """Read the records of a CSV output's part files in file name order, without Spark."""
    records = []
    for part_path in sorted(csv_dir.glob("part-*")):
        with part_path.open(encoding="utf-8-sig", newline="") as file:
            records += csv.DictReader(file)
    return records


def dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the columns and row count of each shuffle in its plan."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((list(node.schema().fieldNames()), row_count))
        nodes += (node.children().apply(i) for i in range(node.children().size()))
    return shuffles


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match, with a tolerance for floats. Ignore row order unless ``ordered``."""
    actual_rows, expected_rows = (
        _as_tuples(rows, ordered) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{row} != {expected_row}"


def _as_tuples(rows: DataFrame | Iterable[Sequence], ordered: bool) -> list[tuple]:
    tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return tuples if ordered else sorted(tuples, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected and type(actual) is type(expected)


def two_sided_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    steps = 200_000
    x = (np.arange(steps) + 0.5) * abs(t) / steps
    gamma_ratio = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    density = (
        gamma_ratio / math.sqrt(dof * math.pi) * (1 + x**2 / dof) ** (-(dof + 1) / 2)
    )
    return float(1 - 2 * density.mean() * abs(t))


def pooled_t_statistic(first: Sequence[float], second: Sequence[float]) -> float:
    sum_of_squares = np.var(first) * len(first) + np.var(second) * len(second)
    variance = (
        sum_of_squares
        / (len(first) + len(second) - 2)
        * (1 / len(first) + 1 / len(second))
    )
    return float((np.mean(first) - np.mean(second)) / math.sqrt(variance))


@contextmanager
def running_ahead(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> Iterator[dict[str, Future[DataFrame]]]:
    """Run commands concurrently, since a single command leaves most cores idle on small data."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(COMMANDS[name], spark, data_dir) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


class SqlDefinitionRunner:
    """Runs the SQL definitions on a data directory, materializing each dependency only once."""

    def __init__(self, data_dir: str | Path) -> None:
        self.connection = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            self.connection.read_parquet(file_glob).create_view(path.stem)

    def __getitem__(self, name: str) -> duckdb.DuckDBPyRelation:
        for dep in sql_definitions.resolve_dependencies(name):
            definition = sql_definitions.select(dep)
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {dep} AS {definition}")
        return self.connection.sql(sql_definitions.select(name))

    def dicts(self, name: str) -> list[dict]:
        result = self[name]
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_definition(
    result_df: DataFrame, runner: SqlDefinitionRunner, name: str
) -> None:
    """Assert that columns and rows match the SQL definition, in order if it has an ORDER BY."""
    expected = runner[name]
    assert result_df.columns == expected.columns
    assert_rows_equal(
        result_df,
        expected.fetchall(),
        ordered="\nORDER BY" in sql_definitions.select(name),
    )
