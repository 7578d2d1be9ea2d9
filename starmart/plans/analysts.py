"""SQL access to the processed layer for analysts and their tools."""

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import ReadOnlyError
from starmart.files import literal
from starmart.functions.text import quoted
from starmart.schema import PROCESSED
from starmart.sources.warehouse import Release, Warehouse


class AnalystSession:
    """Runs queries over the processed tables of one release, using unqualified table names.

    The tables are views in an isolated session that has no raw layer views and cannot query files
    by path. This prevents mistakes but is not access control; use storage permissions for that.
    """

    def __init__(self, warehouse: Warehouse):
        self._session = _create_isolated_session(warehouse.spark)
        release = Warehouse(self._session, warehouse.root).current()
        for name, table in _get_processed_tables(release).items():
            release.table(table).createOrReplaceTempView(name)

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a single read-only query, binding `parameters` to its `:name` markers."""
        # In Spark's grammar only a query can start with a parenthesis, so DDL and DML fail to parse.
        wrapped_query = f"({query.strip().removesuffix(';')}\n)"
        try:
            return self._session.sql(wrapped_query, args=parameters or None)
        except ParseException as error:
            raise ReadOnlyError(
                f"not a single valid query: {error.getMessage()}"
            ) from error


def register_views(warehouse: Warehouse, database: str = PROCESSED) -> None:
    """Register the processed tables as views in a database, for tools that use the catalog.

    The views are pinned to the current release, so call this again after publishing a new one.
    """
    spark = warehouse.spark
    release = warehouse.current()
    location = f"{warehouse.root}/_catalog".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'")
    for name, table in _get_processed_tables(release).items():
        view = f"{quoted(database)}.{quoted(name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_build_select_sql(release, table)}"
        )


def _build_select_sql(release: Release, table: str) -> str:
    """Build a query for `table` that needs no temporary view. An empty first SELECT sets the types."""
    schema = release.schema(table)
    typed_nulls = (
        f"cast(null AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    )
    columns = ", ".join(map(quoted, schema.names))
    selects = [f"SELECT {', '.join(typed_nulls)} WHERE false"]
    selects += (
        f"SELECT {columns} FROM parquet.{quoted(literal(p))}"
        for p in release.paths(table)
    )
    return " UNION ALL ".join(selects)


def _get_processed_tables(release: Release) -> dict[str, str]:
    prefix = f"{PROCESSED}."
    return {
        name.removeprefix(prefix): name
        for name in release.tables
        if name.startswith(prefix)
    }


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    return session
