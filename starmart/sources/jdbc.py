"""Read and write relational database tables through Spark's JDBC data source."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr

from starmart.errors import ConfigurationError, DatabaseError
from starmart.files import qualify_path
from starmart.functions.casts import try_finite
from starmart.functions.text import quoted
from starmart.scratch import is_local, new_scratch_path, workspace

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.starmart.jdbc."
ROWS_PER_INSERT = 1000
MAX_WRITE_ATTEMPTS = 3

_READ_OPTIONS = {
    "fetchsize": "10000",
    "pushDownPredicate": "false",
    "preferTimestampNTZ": "true",
}

# IDs are first taken modulo this prime, so that evenly spaced IDs do not all land in one partition.
_PARTITION_HASH_PRIME = 1_000_003

# Doubles that Derby cannot store. Their 1-based index in this array goes into a companion column.
_SPECIAL_DOUBLES = "array('NaN', 'Infinity', '-Infinity', '-0.0')"
_SPECIAL_COLUMN_SUFFIX = "__special"

# Embedded Derby: disable the log file in the working directory and size buffers for bulk loads.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": str(1024**2),
    "derby.storage.logSwitchInterval": str(64 * 1024**2),
    "derby.storage.checkpointInterval": str(128 * 1024**2),
    "derby.storage.fileSyncTransactionLog": "true",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and per-job limits on concurrent connections."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    readers: int = 8
    writers: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Build a Database from `spark.starmart.jdbc.*`, or return None if no URL is set."""
        names = "url", "user", "password", "driver", "readers", "writers"
        raw_settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None) for name in names
        }
        settings = {name: value for name, value in raw_settings.items() if value}
        limits = {
            name: int(settings[name])
            for name in ("readers", "writers")
            if name in settings
        }
        return cls(**settings | limits) if "url" in settings else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-process Derby database for testing jobs locally. It opens no port."""
        if not is_local(spark):
            raise ConfigurationError(
                f"set {SETTING_PREFIX}url to a database executors can reach"
            )
        scheme, _, path = qualify_path(
            spark, new_scratch_path(spark, "database")
        ).partition(":")
        for setting in _DERBY_SETTINGS.items():
            spark._jvm.System.getProperties().putIfAbsent(*setting)
        location = path if scheme == "file" else f"memory:{uuid.uuid4().hex}"
        return cls(f"jdbc:derby:{location};create=true")

    @property
    def properties(self) -> dict[str, str]:
        """The JDBC connection properties, excluding unset values."""
        props = {"user": self.user, "password": self.password, "driver": self.driver}
        return {name: value for name, value in props.items() if value}

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, which has its own rename syntax and cannot store some doubles."""
        return self.url.startswith("jdbc:derby:")


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Read all of `schema.table`, hash-partitioned on the integer column `split_by` if given.

    Hashing balances the partitions even if values are clustered; nulls go to the first partition.
    Predicate pushdown is disabled because databases have their own rules for case and trailing
    spaces.
    """
    reader = spark.read.options(**_READ_OPTIONS | options)
    predicates = None
    with _translate_jdbc_errors(f"reading {table}"):
        if split_by:
            name = _get_dialect(spark, database).quoteIdentifier(split_by)
            bucket_expr = f"COALESCE(ABS(MOD(MOD({name}, {_PARTITION_HASH_PRIME}), {database.readers})), 0)"
            predicates = [
                f"{bucket_expr} = {bucket}" for bucket in range(database.readers)
            ]
        df = reader.jdbc(
            database.url, table, predicates=predicates, properties=database.properties
        )
    for name, dtype in df.dtypes:
        if name + _SPECIAL_COLUMN_SUFFIX in df.columns:
            decode_expr = f"{dtype}(get({_SPECIAL_DOUBLES}, {quoted(name + _SPECIAL_COLUMN_SUFFIX)} - 1))"
            df = df.withColumn(name, expr(f"coalesce({decode_expr}, {quoted(name)})"))
            df = df.drop(name + _SPECIAL_COLUMN_SUFFIX)
    return df


def write_jdbc(
    df: DataFrame,
    database: Database,
    table: str,
    column_types: Mapping[str, str] | None = None,
) -> int:
    """Drop, recreate and load `schema.table`, and return its row count.

    Spark types are mapped to their database equivalents unless overridden in `column_types`.
    """
    return replace_tables(database, {table: df}, {table: column_types or {}})[table]


def replace_tables(
    database: Database,
    tables: Mapping[str, DataFrame],
    column_types: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, int]:
    """Replace each `schema.table` in the given order and return the row counts.

    Each is loaded into a staging table, then all are swapped in within one transaction. A failure
    leaves the old tables intact on databases with transactional DDL, such as PostgreSQL and Derby.
    """
    spark = next(iter(tables.values())).sparkSession
    staging_tables = {table: f"{table}_{uuid.uuid4().hex[:12]}" for table in tables}
    with _translate_jdbc_errors(f"replacing {', '.join(tables)}"):
        for schema in {_split_table_name(table)[0] for table in tables}:
            if not _table_exists(spark, database, schema):
                _execute(spark, database, [f"CREATE SCHEMA {schema}"])
        try:
            row_counts = {
                table: _write_staging_table(
                    df,
                    database,
                    staging_tables[table],
                    (column_types or {}).get(table, {}),
                )
                for table, df in tables.items()
            }
            drops = _build_drop_statements(spark, database, list(reversed(tables)))
            renames = [
                _build_rename_statement(database, staging_tables[table], table)
                for table in tables
            ]
            _execute(spark, database, drops + renames)
        except Exception:
            _execute(
                spark,
                database,
                _build_drop_statements(spark, database, list(staging_tables.values())),
            )
            raise
    for table, n_rows in row_counts.items():
        log.info("loaded %d rows into %s", n_rows, table)
    return row_counts


def _write_staging_table(
    df: DataFrame, database: Database, table: str, column_types: Mapping[str, str]
) -> int:
    """Write a staging table and validate its row count, retrying on a mismatch.

    Each task commits its partition in one transaction. If the executor is lost right after the
    commit, Spark retries the task and inserts duplicates, which the row count check detects.
    """
    float_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("float", "double") and database.is_derby
    ]
    encode_exprs = [
        f"int(array_position({_SPECIAL_DOUBLES}, string({quoted(name)})))"
        for name in float_cols
    ]
    special_counts = [
        expr(f"count_if({encode_expr} > 0) AS n{i}")
        for i, encode_expr in enumerate(encode_exprs)
    ]
    # Materialize once at full cluster parallelism, since the write uses only a few connections.
    with workspace(df.sparkSession) as materialize:
        observation = Observation()
        df = materialize(
            df.observe(observation, count("*").alias("n_rows"), *special_counts)
        )
        expected_count = observation.get["n_rows"]
        for i, (name, encode_expr) in enumerate(
            zip(float_cols, encode_exprs, strict=True)
        ):
            if observation.get[f"n{i}"]:
                finite_col = try_finite(col(quoted(name)))
                df = df.withColumns(
                    {name: finite_col, name + _SPECIAL_COLUMN_SUFFIX: expr(encode_expr)}
                )
        writer = df.write.options(
            batchsize=ROWS_PER_INSERT, numPartitions=database.writers
        )
        if column_types:
            columns_ddl = ", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
            )
            writer = writer.option("createTableColumnTypes", columns_ddl)
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.jdbc(
                database.url, table, mode="overwrite", properties=database.properties
            )
            (actual_count,) = _ask(
                df.sparkSession, database, f"SELECT COUNT(*) FROM {table}"
            )
            if actual_count == expected_count:
                return actual_count
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
    raise DatabaseError(f"{table} did not end up with its {expected_count} rows")


def _build_drop_statements(
    spark: SparkSession, database: Database, tables: Sequence[str]
) -> list[str]:
    return [
        f"DROP TABLE {table}"
        for table in tables
        if _table_exists(spark, database, *_split_table_name(table))
    ]


def _build_rename_statement(database: Database, old_table: str, new_table: str) -> str:
    new_name = _split_table_name(new_table)[1]
    if database.is_derby:
        return f"RENAME TABLE {old_table} TO {new_name}"
    return f"ALTER TABLE {old_table} RENAME TO {new_name}"


def _split_table_name(table: str) -> tuple[str, str]:
    schema, _, name = table.partition(".")
    if not (schema.isidentifier() and name.isidentifier()):
        raise ValueError(f"a table is named schema.table, not {table}")
    return schema, name


def _table_exists(
    spark: SparkSession, database: Database, schema: str, table: str | None = None
) -> bool:
    with _open_connection(spark, database) as connection:
        metadata = connection.getMetaData()
        normalize_case = (
            str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
        )

        def to_pattern(name: str) -> str:
            return normalize_case(name).replace(
                "_", metadata.getSearchStringEscape() + "_"
            )

        if table is None:
            return metadata.getSchemas(None, to_pattern(schema)).next()
        return metadata.getTables(
            None, to_pattern(schema), to_pattern(table), None
        ).next()


def _ask(spark: SparkSession, database: Database, query: str) -> list[int]:
    """Run a single-row query and return its values as integers, with nulls as 0."""
    with _open_connection(spark, database) as connection:
        result_set = connection.createStatement().executeQuery(query)
        result_set.next()
        return [
            result_set.getLong(i + 1)
            for i in range(result_set.getMetaData().getColumnCount())
        ]


def _execute(
    spark: SparkSession, database: Database, statements: Sequence[str]
) -> None:
    with _open_connection(spark, database) as connection:
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()


@contextmanager
def _open_connection(spark: SparkSession, database: Database) -> Iterator:
    """Yield a connection for statements Spark cannot issue. Uncommitted work is rolled back."""
    jvm = spark._jvm
    if database.driver:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            database.driver
        )
    connection = jvm.java.sql.DriverManager.getConnection(
        database.url, database.user, database.password
    )
    connection.setAutoCommit(False)
    try:
        yield connection
    finally:
        connection.rollback()
        connection.close()


def _get_dialect(spark: SparkSession, database: Database):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)


@contextmanager
def _translate_jdbc_errors(action: str) -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise DatabaseError(
            f"{action} failed: {error.java_exception.getMessage()}"
        ) from error
