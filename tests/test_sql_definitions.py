"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from formulint import sql_definitions
from formulint.commands import COMMANDS
from tests.awkward import write_edge_case_tables
from tests.helpers import SqlDefinitionRunner, running_ahead

COMMANDS_WITH_SQL = sorted(sql_definitions.names() & set(COMMANDS))


@pytest.fixture(scope="module", params=["sf0.01", "odd", "awkward"])
def results(request, spark, data_root, tmp_path_factory):
    data_dir = data_root / request.param
    if request.param == "awkward":
        data_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    elif request.param == "odd" and not data_dir.exists():
        pytest.skip("the data set with extra nulls and repeats is not installed")
    with running_ahead(spark, COMMANDS_WITH_SQL, str(data_dir)) as queries:
        yield queries, SqlDefinitionRunner(data_dir)


def test_every_sql_definition_is_used_by_a_command():
    dependencies = {
        dep
        for name in COMMANDS_WITH_SQL
        for dep in sql_definitions.resolve_dependencies(name)
    }
    assert sql_definitions.names() == dependencies | set(COMMANDS_WITH_SQL)
