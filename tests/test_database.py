"""Tests for JDBC targets, using an embedded database and dummy credentials."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from starmart.errors import ConfigurationError, DatabaseError
from starmart.sources import jdbc
from starmart.sources.jdbc import Database, read_jdbc, replace_tables, write_jdbc
from starmart.sources.tables import read_table
from tests.support import NULL_SALE, make_raw_df, rows, make_sale


@pytest.fixture
def target(spark) -> Database:
    return Database.embedded(spark)


def list_table_names(spark, target) -> list[tuple]:
    user_tables_query = (
        "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') AS own"
    )
    return rows(read_jdbc(spark, target, user_tables_query))


def test_reads_settings_from_session_and_omits_secrets_from_repr(spark, configure):
    assert Database.configured(spark) is None
    settings = {
        "url": "jdbc:x://host/db?password=made-up",
        "password": "made-up",
        "writers": "2",
    }
    configure({jdbc.SETTING_PREFIX + name: value for name, value in settings.items()})
    database = Database.configured(spark)
    assert database == Database(settings["url"], password="made-up", writers=2)
    assert "made-up" not in repr(database)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError):
        Database.embedded(spark)


def test_unreachable_database_raises_database_error(spark):
    missing_database = Database("jdbc:derby:memory:absent")
    with pytest.raises(DatabaseError, match="raw.sales"):
        write_jdbc(spark.range(1), missing_database, "raw.sales")
    with pytest.raises(DatabaseError, match="raw.sales"):
        read_jdbc(spark, missing_database, "raw.sales")


def test_rows_round_trip_and_overwrite_previous_load(spark, target):
    edge_case_fields = {
        "city": " Zürich ",
        "product": "x\ny" * 20_000,
        "invoice_date": date(1899, 12, 31),
    }
    sales = [
        make_sale(-(2**62), **edge_case_fields),
        make_sale(2**62, operating_margin=1 / 3),
        make_sale(None, **NULL_SALE),
    ]
    raw_df = make_raw_df(spark, sales * 2)
    write_jdbc(spark.range(5), target, "raw.sales")
    assert write_jdbc(raw_df, target, "raw.sales") == 6
    stored_df = read_jdbc(spark, target, "raw.sales", split_by="row_id")
    assert stored_df.rdd.getNumPartitions() == target.readers
    assert (stored_df.dtypes, rows(stored_df)) == (raw_df.dtypes, rows(raw_df))
    assert stored_df.filter("city = ' Zürich'").isEmpty()


def test_special_floats_unsupported_by_derby_round_trip(spark, target):
    margins = [math.nan, -math.inf, math.inf, -0.0, None, 0.5]
    raw_df = make_raw_df(
        spark, [make_sale(n, operating_margin=value) for n, value in enumerate(margins)]
    )
    write_jdbc(raw_df, target, "raw.sales")
    stored_df = read_jdbc(spark, target, "raw.sales")
    assert stored_df.dtypes == raw_df.dtypes
    assert str(rows(stored_df, "row_id", "operating_margin")) == str(
        list(enumerate(margins))
    )


def test_sparse_ids_are_read_into_balanced_partitions(spark, target, data_dir):
    ids_df = read_table(spark, data_dir, "sales_incoming").select("row_id")
    write_jdbc(ids_df, target, "raw.ids")
    stored_df = read_jdbc(spark, target, "raw.ids", split_by="row_id")
    assert rows(stored_df) == rows(ids_df)
    partition_sizes = Counter(rows(stored_df.selectExpr("spark_partition_id()")))
    assert max(partition_sizes.values()) < 2 * partition_sizes.total() / target.readers


def test_declared_types_override_dataframe_schema(spark, target):
    write_jdbc(spark.range(0), target, "raw.counts", {"id": "int"})
    assert read_jdbc(spark, target, "raw.counts", split_by="id").dtypes == [
        ("id", "int")
    ]


def test_failed_write_preserves_existing_tables_and_drops_staging(spark, target):
    replace_tables(target, {"a.one": spark.range(1), "a.two": spark.range(1)})
    tables_with_overflow = {
        "a.one": spark.range(2),
        "a.two": spark.range(2**40, 2**40 + 1),
    }
    with pytest.raises(DatabaseError):
        replace_tables(target, tables_with_overflow, {"a.two": {"id": "int"}})
    assert rows(read_jdbc(spark, target, "a.one")) == [(0,)]
    assert list_table_names(spark, target) == [("ONE",), ("TWO",)]


def test_table_is_rewritten_when_task_retry_duplicates_rows(spark, target, monkeypatch):
    original_write = DataFrameWriter.jdbc
    duplicate_flags = iter([True])

    def duplicate_first_write(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if next(duplicate_flags, False):
            original_write(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert write_jdbc(spark.range(2), target, "a.one") == 2
    assert rows(read_jdbc(spark, target, "a.one")) == [(0,), (1,)]
