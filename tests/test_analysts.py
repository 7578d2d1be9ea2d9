"""Tests for SQL access to the processed layer."""

import pytest
from pyspark.errors import AnalysisException

from starmart.errors import ReadOnlyError
from starmart.plans.analysts import AnalystSession, register_views
from starmart.sources.warehouse import Warehouse
from tests.support import rows


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("analysts")))
    with warehouse.draft() as draft:
        draft.replace_all(
            {"processed.ids": spark.range(2), "raw.hidden": spark.range(1)}
        )
        draft.append_all(
            {"processed.ids": spark.range(2, 3), "processed.bare": spark.range(0)}
        )
    return warehouse


@pytest.fixture(scope="module")
def analyst(stocked) -> AnalystSession:
    return AnalystSession(stocked)


def test_queries_support_unqualified_table_names_and_parameters(spark, analyst):
    query = "WITH big AS (SELECT * FROM ids WHERE id >= :low) SELECT sum(id) FROM big;"
    assert rows(analyst.sql(query, low=1)) == [(3,)]
    assert rows(analyst.sql("SELECT count(*) FROM bare -- none yet")) == [(0,)]
    assert not spark.catalog.tableExists("ids")


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW ids",
        "INSERT INTO ids VALUES (9)",
        "WITH more AS (SELECT 9) INSERT OVERWRITE ids SELECT * FROM more",
        "FROM ids INSERT INTO ids SELECT id",
        "SET spark.sql.runSQLOnFiles = true",
        "SELECT 1); DROP VIEW ids; (SELECT 1",
    ],
)
def test_only_single_read_only_query_is_allowed(analyst, statement):
    with pytest.raises(ReadOnlyError):
        analyst.sql(statement)
    assert analyst.sql("SELECT * FROM ids").count() == 3


def test_raw_layer_is_not_accessible(stocked, analyst):
    (path,) = stocked.current().paths("raw.hidden")
    for source in ("hidden", "raw.hidden", f"parquet.`{path}`"):
        with pytest.raises(AnalysisException):
            analyst.sql(f"SELECT * FROM {source}")


def test_catalog_views_cover_appended_and_empty_tables(spark, stocked):
    register_views(stocked, "for_tools")
    assert rows(spark.table("for_tools.ids")) == [(0,), (1,), (2,)]
    assert spark.table("for_tools.bare").dtypes == [("id", "bigint")]
    assert not spark.catalog.tableExists("for_tools.hidden")
