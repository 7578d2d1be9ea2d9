"""The command line: one command per job, for a scheduler or a person to run.

Every command ends with a non-zero status if its job fails.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import ConfigurationError, StarmartError
from starmart.models import elasticity, forecast, sales_method, segments
from starmart.plans import (
    analysts,
    corrections,
    database,
    incremental,
    load,
    resent,
    transform,
)
from starmart.plans.cleaning import clean_sales, publish_cleaned
from starmart.plans.cycle import apply_changes
from starmart.plans.raw import read_raw_sales
from starmart.plans.repair import repair_and_publish
from starmart.plans.star import Dimensions, MatchMode, Star
from starmart.plans.wide import publish_wide
from starmart.quality import (
    labels,
    measures,
    profile,
    reconciliation,
    repairs,
    timeliness,
)
from starmart.reports import dashboard, drilldowns, estimates, trends
from starmart.schema import STAR_RAW_BOOKMARK, RAW_TABLE
from starmart.session import get_session
from starmart.sources import workbooks
from starmart.sources.jdbc import SETTING_PREFIX, Database
from starmart.sources.tables import read_feed, read_parquet
from starmart.sources.warehouse import Warehouse
from starmart.streaming import loads, summaries

log = logging.getLogger("starmart")

# Views of workbook files, and of Parquet tables of sheet rows. None of them stores anything.
FILE_REPORTS = {
    "verdicts": load.intake_report,
    "headers": workbooks.scan_headers,
    "schema": workbooks.infer_schema,
    "cells": workbooks.scan_cells,
    "table": workbooks.tabulate,
}
SHEET_REPORTS = {
    "rejected-cells": load.rejected_cells,
    "rounding-loss": measures.rounding_loss,
}

# Jobs that take a Parquet table of changes, and views of what such changes would do to raw.
INCREMENTAL_LOADS = {
    "sales": incremental.append_sales,
    "corrections": corrections.apply_corrections,
    "history": corrections.store_history,
    "restatement": corrections.restate_monthly_revenue,
    "resent-files": resent.replace_resent_files,
}
PREVIEWS = {
    "key-drift": corrections.key_drift_after,
    "resent-files": resent.diff_resent_files,
}

# Streaming jobs, and the feed that each one reads if that is not the sales feed.
STREAMS = {
    "raw": loads.append_raw,
    "star": loads.extend_star,
    "text": loads.load_text,
    "corrections": loads.apply_corrections,
    "monthly-revenue": summaries.monthly_revenue,
    "top-products": summaries.top_products,
    "monitor": summaries.load_monitor,
}
STREAM_SOURCES = {"text": "sheet_text", "corrections": "sale_corrections"}

# Reports on the raw table as it is, and on the clean sales.
RAW_REPORTS = {
    "column-profile": profile.column_profile,
    "key-conflicts": profile.key_conflicts,
    "late-arrivals": timeliness.late_arrivals,
    "without-repeats": repairs.without_repeats,
}
SALES_REPORTS = {
    "cube": drilldowns.dashboard_cube,
    "geography": drilldowns.geography_rollup,
    "regional-top-products": drilldowns.top_products_by_region_month,
    "product-ranking": drilldowns.product_revenue_ranking,
    "retailer-scorecard": drilldowns.retailer_scorecard,
    "growth": trends.revenue_growth,
    "rolling-revenue": trends.rolling_retailer_revenue,
    "price-history": trends.product_price_history,
    "active-members": estimates.active_members,
    "order-values": estimates.order_value_quantiles,
    "frequent-products": estimates.frequent_products,
    "sample": estimates.sales_sample,
    "inconsistent-measures": measures.inconsistent_measures,
    "price-outliers": measures.price_outliers,
    "reporting-gaps": timeliness.reporting_gaps,
    "missing-regions": repairs.missing_regions,
    "standard-labels": labels.standard_labels,
    "product-typos": labels.product_typo_groups,
    "retailer-identities": labels.retailer_identities,
    "price-elasticity": elasticity.price_elasticity,
    "retailer-segments": segments.retailer_segments,
}

_ARGUMENTS = {
    "path": {"help": "the input: a file, a folder or a pattern"},
    "query": {"help": "one SELECT statement"},
    "table": {"help": "a name such as raw.workbooks"},
    "first": {
        "type": date.fromisoformat,
        "help": "a day in the first month to learn from",
    },
    "last": {
        "type": date.fromisoformat,
        "help": "a day in the last month to learn from",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "learn from the sales dated before this day",
    },
    "sales": {"help": "a Parquet table of new sales"},
    "edits": {"help": "a Parquet table of corrections"},
    "files": {"help": "a Parquet table of resent files"},
    "--star": {"action": "store_true", "help": "also carry the sales into the star"},
    "--jdbc": {
        "action": "store_true",
        "help": f"use the database of {SETTING_PREFIX}url",
    },
    "--match": {
        "choices": ("path", "name"),
        "default": "path",
        "help": "how states are found",
    },
    "--days": {
        "type": float,
        "default": 7,
        "help": "how long a folder must have been out of use",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep polling, for example every "30 seconds"',
    },
}


class Commands:
    """One method per command. Its docstring is the help text, and a frame it returns is shown."""

    def __init__(self, spark: SparkSession, root: str | None):
        self._spark = spark
        self._root = root

    def refresh(self, path: str, match: MatchMode, jdbc: bool) -> None:
        """The daily job: load the workbooks and, if that succeeds, transform."""
        self.load(path, jdbc)
        self.transform(match, jdbc)

    def load(self, path: str, jdbc: bool) -> None:
        """Replace the raw table from workbooks."""
        if jdbc:
            database.load_workbooks(self._spark, self._database(), path)
        else:
            load.load_workbooks(self._warehouse(), path)

    def load_values(self, path: str, jdbc: bool) -> None:
        """Replace the raw table from Parquet rows that a spreadsheet reader has decoded."""
        if jdbc:
            database.load_sheets(self._database(), self._read(path))
        else:
            load.load_raw(self._warehouse(), self._read(path))

    def load_text(self, path: str) -> None:
        """Type Parquet rows of text cells, and quarantine those that do not fit."""
        load.load_text(self._warehouse(), self._read(path))

    def transform(self, match: MatchMode, jdbc: bool) -> None:
        """Rebuild the six dimensions and the fact table from the raw table."""
        if jdbc:
            database.transform(self._spark, self._database(), match)
        else:
            transform.transform(self._warehouse(), match)

    def clean(self) -> None:
        """Publish the flat table of clean sales."""
        publish_cleaned(self._warehouse())

    def repair(self) -> None:
        """Publish the star of the sales with unified labels, filled regions and no repeats."""
        repair_and_publish(self._warehouse())

    def widen(self) -> DataFrame:
        """Publish the raw table with every workbook column under its header."""
        return publish_wide(self._warehouse())

    def dashboard(self, jdbc: bool) -> DataFrame:
        """Compute the dashboard's four metrics and three charts; a warehouse also stores them."""
        if jdbc:
            return database.dashboard(self._spark, self._database()).orderBy(
                "tile", "place"
            )
        return dashboard.refresh_dashboard(self._warehouse()).orderBy("tile", "place")

    def end_to_end(self, path: str, jdbc: bool) -> DataFrame:
        """Refresh from the workbooks, and compute the dashboard."""
        self.refresh(path, "path", jdbc)
        return self.dashboard(jdbc)

    def check(self, name: str, path: str) -> DataFrame:
        """Look into workbooks or sheet rows without loading them."""
        if name in SHEET_REPORTS:
            return SHEET_REPORTS[name](self._read(path))
        return FILE_REPORTS[name](
            workbooks.read_landed_files(self._spark, path).drop("loaded_at")
        )

    def apply(self, name: str, path: str) -> DataFrame | None:
        """Apply a Parquet table of new sales, corrections or resent files."""
        with self._warehouse().draft() as draft:
            return INCREMENTAL_LOADS[name](draft, self._read(path))

    def cycle(self, sales: str, edits: str, files: str) -> None:
        """Apply new sales, corrections and resent files, and rebuild and verify the star."""
        apply_changes(self._warehouse(), *map(self._read, (sales, edits, files)))

    def preview(self, name: str, path: str) -> DataFrame:
        """Show what corrections or resent files would change."""
        return PREVIEWS[name](self._raw(), self._read(path))

    def keys(self, path: str) -> DataFrame:
        """Show the existing keys of new sales, and which of their members are unknown."""
        dims = Dimensions.published(self._warehouse().current())
        return incremental.look_up_existing_keys(self._read(path), dims)

    def watch(self, path: str, every: str | None, star: bool) -> None:
        """Append workbooks to the raw table as they land."""
        start = loads.publish_arrivals if star else loads.ingest_arrivals
        start(self._warehouse(), path, every).awaitTermination()

    def stream(self, name: str, path: str, every: str | None) -> None:
        """Run a job on a feed of Parquet files."""
        feed = read_feed(self._spark, path, STREAM_SOURCES.get(name, "sales_incoming"))
        STREAMS[name](self._warehouse(), feed, every).awaitTermination()

    def report(self, name: str) -> DataFrame:
        """Compute a report or a quality check from the raw table."""
        if name in RAW_REPORTS:
            return RAW_REPORTS[name](self._raw())
        return SALES_REPORTS[name](clean_sales(self._raw()))

    def forecast(self, first: date, last: date) -> DataFrame:
        """Forecast each region's revenue for the six months after a period."""
        return forecast.forecast_revenue(clean_sales(self._raw()), first, last)

    def predict_methods(self, before: date) -> DataFrame:
        """Predict the sales method of later, undated and unlabelled sales."""
        return sales_method.predict_methods(clean_sales(self._raw()), before)

    def reconcile(self) -> DataFrame:
        """Compare the published star with the raw table, and fail if their totals differ."""
        release = self._warehouse().current()
        sales = clean_sales(read_raw_sales(release))
        star = Star.published(release)
        reconciliation.check_totals(sales, star)
        return reconciliation.reconcile(sales, star)

    def sql(self, query: str) -> DataFrame:
        """Run a read-only query over the processed tables."""
        return analysts.AnalystSession(self._warehouse()).sql(query)

    def register(self) -> None:
        """Point the catalog views processed.* at the current tables."""
        analysts.register_views(self._warehouse())

    def tables(self) -> DataFrame | None:
        """List the tables with their sizes."""
        release = self._warehouse().current()
        tables = {name: release.table(name) for name in sorted(release.tables)}
        return transform.table_counts(tables) if tables else None

    def show(self, table: str) -> DataFrame:
        """Print or export a table."""
        return self._raw() if table == RAW_TABLE else self._warehouse().table(table)

    def compact(self, table: str) -> None:
        """Rewrite a table that many small appends have scattered."""
        with self._warehouse().draft() as draft:
            rows = draft.table(table)
            in_star = table == RAW_TABLE and draft.is_at(table, STAR_RAW_BOOKMARK)
            # Files that each hold one range of ids let later jobs skip most of them.
            ids = [
                name for name in ("row_id", "transaction_id") if name in rows.columns
            ]
            draft.replace(table, rows.orderBy(*ids) if ids else rows.hint("rebalance"))
            if in_star:
                draft.bookmark(RAW_TABLE, STAR_RAW_BOOKMARK)

    def unused(self, days: float) -> None:
        """Print the folders of replaced tables and failed jobs. Nothing is removed."""
        for folder in self._warehouse().unused_folders(
            datetime.now() - timedelta(days=days)
        ):
            print(folder)

    def _warehouse(self) -> Warehouse:
        if not self._root:
            raise ConfigurationError("name the warehouse folder with --warehouse")
        return Warehouse(self._spark, self._root)

    def _database(self) -> Database:
        configured = Database.configured(self._spark)
        if configured is None:
            raise ConfigurationError(f"--jdbc needs the setting {SETTING_PREFIX}url")
        return configured

    def _raw(self) -> DataFrame:
        return read_raw_sales(self._warehouse().current())

    def _read(self, path: str) -> DataFrame:
        return read_parquet(self._spark, path)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    commands = Commands(get_session(args.master, dict(args.conf)), args.warehouse)
    try:
        result = args.run(
            commands, **{name: getattr(args, name) for name in args.passed}
        )
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.rows, truncate=60)
    except (StarmartError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", metavar="FOLDER", help="the root folder of the tables"
    )
    common.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    common.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    common.add_argument(
        "--output", metavar="FOLDER", help="write a result here as Parquet"
    )
    common.add_argument(
        "--rows", type=int, default=100, help="rows of a result to print otherwise"
    )
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *arguments: str, jobs: Mapping[str, Callable] | None = None
    ) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            parents=[common],
            help=run.__doc__,
            description=run.__doc__,
            epilog="\n".join(
                f"{name}: {_get_help_summary(job)}"
                for name, job in (jobs or {}).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added = (
            [command.add_argument("name", choices=jobs, help="see below")]
            if jobs
            else []
        )
        added += (command.add_argument(name, **_ARGUMENTS[name]) for name in arguments)
        command.set_defaults(run=run, passed=[argument.dest for argument in added])

    add(Commands.refresh, "path", "--match", "--jdbc")
    add(Commands.load, "path", "--jdbc")
    add(Commands.load_values, "path", "--jdbc")
    add(Commands.load_text, "path")
    add(Commands.transform, "--match", "--jdbc")
    add(Commands.clean)
    add(Commands.repair)
    add(Commands.widen)
    add(Commands.dashboard, "--jdbc")
    add(Commands.end_to_end, "path", "--jdbc")
    add(Commands.check, "path", jobs=FILE_REPORTS | SHEET_REPORTS)
    add(Commands.apply, "path", jobs=INCREMENTAL_LOADS)
    add(Commands.cycle, "sales", "edits", "files")
    add(Commands.preview, "path", jobs=PREVIEWS)
    add(Commands.keys, "path")
    add(Commands.watch, "path", "--every", "--star")
    add(Commands.stream, "path", "--every", jobs=STREAMS)
    add(Commands.report, jobs=RAW_REPORTS | SALES_REPORTS)
    add(Commands.forecast, "first", "last")
    add(Commands.predict_methods, "before")
    add(Commands.reconcile)
    add(Commands.sql, "query")
    add(Commands.register)
    add(Commands.tables)
    add(Commands.show, "table")
    add(Commands.compact, "table")
    add(Commands.unused, "--days")
    return parser


def _get_help_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value
