"""Warehouse tables with atomic publishing, so that readers never see partial writes.

Tables are plain Parquet, written to new directories under `<root>/<namespace>/<table>/`.
Nothing is overwritten or deleted. Once all of a job's writes succeed, a small numbered manifest
under `<root>/_releases/` lists the directories that now make up each table. A job that fails
earlier leaves no visible changes and can be retried without cleanup.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from posixpath import basename, dirname

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from starmart import files
from starmart.errors import MissingInputError, PublishConflictError, SchemaError
from starmart.operators.joins import lookup
from starmart.scratch import new_scratch_path
from starmart.session import run_concurrently

log = logging.getLogger(__name__)

_DAY_COLUMN = "day"
# Every table version is retained on disk, so use stronger compression than Spark's default.
_DEFAULT_CODEC = "zstd"


class Release:
    """An immutable, consistent snapshot of all tables as of one published version."""

    def __init__(
        self, spark: SparkSession, number: int, tables: dict, batches: dict[str, int]
    ):
        self.spark = spark
        self.number = number
        self.tables = tables
        self.batches = batches

    def has(self, name: str) -> bool:
        """Whether a table such as `raw.sales_raw` exists."""
        return name in self.tables

    def table(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self._read(name, self.paths(name))

    def appended_since(self, earlier_release: "Release", name: str) -> DataFrame:
        """Read rows added to an append-only table since a release, without scanning older rows."""
        seen_paths = (
            set(earlier_release.paths(name)) if earlier_release.has(name) else set()
        )
        return self._read(
            name, [path for path in self.paths(name) if path not in seen_paths]
        )

    def gained(self, name: str, bookmark: str) -> DataFrame:
        """Read the table's directories not recorded in `bookmark`, or all if it does not exist."""
        seen_paths = set(self.paths(bookmark)) if self.has(bookmark) else set()
        return self._read(
            name, [path for path in self.paths(name) if path not in seen_paths]
        )

    def only_grew(self, name: str, bookmark: str) -> bool:
        """Return whether `bookmark` exists and any later changes to the table were appends."""
        return self.has(bookmark) and set(self.paths(bookmark)) <= set(self.paths(name))

    def is_at(self, name: str, bookmark: str) -> bool:
        """Return whether `bookmark` exists and the table has not changed since."""
        return self.has(bookmark) and self.paths(bookmark) == self.paths(name)

    def days(self, name: str, days: Iterable[date | str]) -> DataFrame:
        """Read only the given day partitions of a table written by `replace_days`."""
        partitions = {f"{_DAY_COLUMN}={day}" for day in days}
        return self._read(
            name, [path for path in self.paths(name) if basename(path) in partitions]
        )

    def paths(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        if not self.has(name):
            raise MissingInputError(f"the warehouse has no table {name}")
        return self.tables[name]["paths"]

    def schema(self, name: str) -> StructType:
        """Return a table's schema. Columns missing from older files are read as null."""
        return StructType.fromJson(self.tables[name]["schema"])

    def n_rows(self, name: str) -> int:
        """Return a table's row count. Only adopted or day-partitioned tables need a scan."""
        stored_count = self._known_rows(name)
        return self.table(name).count() if stored_count is None else stored_count

    def _known_rows(self, name: str) -> int | None:
        return self.tables[name].get("n_rows") if self.has(name) else 0

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema(name)).limit(0)
        return self.spark.read.schema(self.schema(name)).parquet(
            *map(files.literal, paths)
        )


class Draft(Release):
    """An unpublished release. Its writes are visible only to the job that is building it."""

    def __init__(self, base: Release, root: str):
        super().__init__(base.spark, base.number, dict(base.tables), dict(base.batches))
        self.base = base
        self.used: set[str] = set()
        self.rows_written: dict[str, int] = {}
        self._root = root

    def has(self, name: str) -> bool:
        self.used.add(name)
        return super().has(name)

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace such as `raw` if it does not exist."""
        files.create_directory(self.spark, f"{self._root}/{namespace}")

    def adopt(self, name: str, path: str) -> None:
        """Register existing, unpartitioned Parquet as a table without copying or modifying it."""
        schema = self.spark.read.parquet(files.literal(path)).schema
        self._set(name, schema, [files.qualify_path(self.spark, path)])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with `df` and return the written rows."""
        new_paths = self._write(name, df)
        self._set(name, df.schema, new_paths, self.rows_written[name])
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the written rows."""
        schema = self._widened(name, df)
        existing_paths = self.paths(name) if self.has(name) else []
        existing_count = self._known_rows(name)
        new_paths = self._write(name, df)
        n_rows = (
            None if existing_count is None else existing_count + self.rows_written[name]
        )
        self._set(name, schema, existing_paths + new_paths, n_rows)
        return self._read(name, new_paths)

    def truncate(self, *names: str) -> None:
        """Truncate the given tables, skipping any that do not exist."""
        for name in filter(self.has, names):
            self._set(name, self.schema(name), [], n_rows=0)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, *table) for table in tables.items())
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.append, *table) for table in tables.items())
        )

    def bookmark(self, name: str, bookmark: str) -> None:
        """Record a job's read position in a table as a second table with the same paths."""
        self._set(bookmark, self.schema(name), self.paths(name), self._known_rows(name))

    def upsert(
        self, name: str, df: DataFrame, keys_df: DataFrame, spread_by: str | None = None
    ) -> None:
        """Rewrite a table, deleting rows that match `keys_df` (null-safe) and inserting `df`."""
        if self.has(name):
            existing_df = self.table(name)
            join_keys = keys_df.columns
            retained_df = lookup(
                existing_df,
                keys_df.distinct(),
                join_keys,
                how="left_anti",
                spread_by=spread_by,
            )
            df = retained_df.unionByName(df, allowMissingColumns=True)
        self.replace(name, df)

    def replace_days(self, name: str, df: DataFrame, date_col: str) -> list[str]:
        """Overwrite the `date_col` partitions present in `df` and return their dates."""
        existing_paths = self.paths(name) if self.has(name) else []
        output_dirs = self._write(
            name,
            df.withColumn(_DAY_COLUMN, col(date_col)).hint("rebalance", _DAY_COLUMN),
            _DAY_COLUMN,
        )
        patterns = (
            f"{files.literal(output_dir)}/{_DAY_COLUMN}=*" for output_dir in output_dirs
        )
        new_partitions = {
            basename(path): path
            for pattern in patterns
            for path, _ in files.list_modification_times(self.spark, pattern)
        }
        retained_paths = [
            path for path in existing_paths if basename(path) not in new_partitions
        ]
        self._set(name, df.schema, [*retained_paths, *new_partitions.values()])
        return [
            partition.removeprefix(f"{_DAY_COLUMN}=") for partition in new_partitions
        ]

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> list[str]:
        namespace, _, table = name.partition(".")
        if not (namespace.isidentifier() and table.isidentifier()):
            raise ValueError(f"a table is named namespace.table, not {name}")
        self.create_namespace(namespace)
        output_dir = f"{self._root}/{namespace}/{table}/{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("n_rows"))
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
        )
        observed_df.write.partitionBy(*partition_by).parquet(
            output_dir, compression=codec
        )
        self.rows_written[name] = n_rows = observation.get["n_rows"]
        log.info("wrote %d rows to %s", n_rows, name)
        return [output_dir] if n_rows else []

    def _widened(self, name: str, df: DataFrame) -> StructType:
        """Return the merged schema: the table's columns followed by any new columns in `df`."""
        fields = (
            {field.name: field for field in self.schema(name)} if self.has(name) else {}
        )
        for field in df.schema.toNullable():
            existing_type = fields.setdefault(field.name, field).dataType
            if existing_type != field.dataType:
                raise SchemaError(
                    f"{name}.{field.name} is {existing_type}, not {field.dataType}"
                )
        return StructType(list(fields.values()))

    def _set(
        self, name: str, schema: StructType, paths: list[str], n_rows: int | None = None
    ) -> None:
        self.used.add(name)
        schema_json = schema.toNullable().jsonValue()
        self.tables[name] = {"schema": schema_json, "paths": paths, "n_rows": n_rows}


class Warehouse:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared checkpoint directory for a single run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release."""
        path = files.find_last_match(
            self.spark, f"{files.literal(self.root)}/_releases/*.json"
        )
        return self._release(path) if path else Release(self.spark, 0, {}, {})

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest release. Use `current` for consistent multi-table reads."""
        return self.current().table(name)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Stage a job's writes and publish them atomically if the block exits without an error."""
        draft = Draft(self.current(), self.root)
        yield draft
        tables = _get_changed_entries(draft.base.tables, draft.tables)
        batches = _get_changed_entries(draft.base.batches, draft.batches)
        latest = draft.base
        while (tables or batches) and not self._publish_after(latest, tables, batches):
            latest = self.current()
            conflicts = (
                draft.used
                & _get_changed_entries(draft.base.tables, latest.tables).keys()
            )
            if conflicts:
                raise PublishConflictError(
                    f"another job changed {', '.join(sorted(conflicts))}"
                )

    def unused_folders(self, since: datetime) -> list[str]:
        """List table directories written before `since` and not in any release current since then.

        They were superseded, or orphaned by a failed job. They are safe to delete, provided that
        no job that started before `since` is still running.
        """
        root = files.literal(self.root)
        cutoff = since.timestamp()
        referenced_paths = set()
        for path, published_at in reversed(
            files.list_modification_times(self.spark, f"{root}/_releases/*.json")
        ):
            release = self._release(path)
            referenced_paths.update(
                data_path
                for name in release.tables
                for data_path in release.paths(name)
            )
            if published_at < cutoff:
                break
        referenced_paths |= {dirname(path) for path in referenced_paths}
        data_dirs = files.list_modification_times(
            self.spark, f"{root}/[^_]*/*/{'[0-9a-f]' * 32}"
        )
        return [
            path
            for path, modified_at in data_dirs
            if modified_at < cutoff and path not in referenced_paths
        ]

    def _release(self, path: str) -> Release:
        return Release(self.spark, **json.loads(files.read_text(self.spark, path)))

    def _publish_after(
        self, latest: Release, tables: dict, batches: dict[str, int]
    ) -> bool:
        number = latest.number + 1
        tables = latest.tables | tables
        batches = latest.batches | batches
        manifest = {"number": number, "tables": tables, "batches": batches}
        path = f"{self.root}/_releases/{number:012d}.json"
        return files.create_text(self.spark, path, json.dumps(manifest))


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}
