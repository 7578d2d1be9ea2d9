"""Tests that invoke the CLI commands as a scheduler would, using synthetic workbooks."""

import itertools

import pytest

from starmart import cli
from starmart.plans.raw import read_raw_sales
from starmart.schema import FACT_TABLE, FIRST_RESENT_ID, SUPERSEDED_SALES
from starmart.sources.jdbc import SETTING_PREFIX, Database, read_jdbc
from starmart.sources.tables import FEED_SCHEMAS
from tests.support import (
    RESENT_SCHEMA,
    write_parquet_file,
    make_edit,
    write_files,
    make_resent_line,
    rows,
    make_sale,
)
from tests.workbook_builder import HEADERS, make_sale_row, build_workbook


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master, settings: spark)
    return lambda *arguments: cli.main([*arguments, "--warehouse", warehouse.root])


@pytest.fixture
def result(spark, run, tmp_path):
    output_dirs = (str(tmp_path / f"result-{index}") for index in itertools.count())

    def run_and_read_output(*arguments: str):
        output_dir = next(output_dirs)
        assert run(*arguments, "--output", output_dir) == 0
        return spark.read.parquet(output_dir)

    return run_and_read_output


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(
        tmp_path / "in",
        {
            "a.xlsx": build_workbook(
                [HEADERS, make_sale_row(), make_sale_row(product="Caps")]
            )
        },
    )


def test_daily_workflow_end_to_end(run, result, landing, tmp_path, capsys):
    assert rows(result("check", "verdicts", landing), "status", "n_rows") == [("ok", 2)]
    assert run("refresh", landing) == 0

    incoming_sales = [make_sale(1, region="East", total_sales=5)]
    feed_dir = write_parquet_file(
        tmp_path / "feed" / "0.parquet", incoming_sales, FEED_SCHEMAS["sales_incoming"]
    )
    assert rows(result("keys", feed_dir), "region_id", "product_id") == [(None, 1)]
    assert run("stream", "star", feed_dir) == 0
    assert rows(result("reconcile"), "raw_rows", "fact_rows") == [(1, 1), (2, 2)]

    edits = [make_edit(1, 1, 1, region="East", total_sales=7)]
    edits_dir = write_parquet_file(
        tmp_path / "edits" / "0.parquet", edits, FEED_SCHEMAS["sale_corrections"]
    )
    assert run("apply", "corrections", edits_dir) == 0
    assert run("compact", "raw.sales_raw") == 0
    assert run("transform") == 0
    assert rows(result("sql", "SELECT sum(total_sales) FROM sales_transaction")) == [
        (407,)
    ]
    assert rows(result("report", "growth"), "region", "revenue") == [
        ("East", 7),
        ("West", 400),
    ]
    assert result("report", "without-repeats").count() == 3
    assert (FACT_TABLE, 3, 11) in rows(result("tables"))
    assert run("dashboard") == 0
    assert "best_sales_method" in capsys.readouterr().out


def test_jobs_sharing_a_warehouse_do_not_lose_sales_or_reinsert_removed_ones(
    run, warehouse, tmp_path
):
    def write_landing_file(name: str, units: int) -> str:
        return write_files(
            tmp_path / "in",
            {name: build_workbook([HEADERS, make_sale_row(units_sold=units)])},
        )

    def write_feed_file(name: str, *sales: tuple[int, int]) -> str:
        records = [make_sale(row_id, units_sold=units) for row_id, units in sales]
        return write_parquet_file(
            tmp_path / "feed" / name, records, FEED_SCHEMAS["sales_incoming"]
        )

    def run_and_reconcile(*command: str) -> list[tuple]:
        """Run a command, assert that fact and raw units match, and return raw IDs and units."""
        assert run(*command) == 0
        raw_rows = rows(read_raw_sales(warehouse.current()), "row_id", "units_sold")
        assert rows(warehouse.table(FACT_TABLE), "units_sold") == sorted(
            row[1:] for row in raw_rows
        )
        return raw_rows

    m_id, w_id, a_id = (file_id * 2**20 + 1 for file_id in (1, 2, 3))
    assert run_and_reconcile("refresh", write_landing_file("m.xlsx", 1)) == [(m_id, 1)]
    assert (
        run("watch", write_landing_file("w.xlsx", 2))
        == run("stream", "raw", write_feed_file("0", (7, 3)))
        == 0
    )
    assert run("reconcile") == 1
    assert run_and_reconcile("stream", "star", write_feed_file("1", (7, 3))) == [
        (7, 3),
        (m_id, 1),
        (w_id, 2),
    ]

    resent_lines = [
        make_resent_line(8, 1, src_file=f"file:{tmp_path}/in/m.xlsx", units_sold=5)
    ]
    assert (
        run(
            "apply",
            "resent-files",
            write_parquet_file(tmp_path / "resent" / "0", resent_lines, RESENT_SCHEMA),
        )
        == 0
    )
    edits = [make_edit(1, w_id, 1, units_sold=6), make_edit(2, m_id, 1)]
    edits_dir = write_parquet_file(
        tmp_path / "edits" / "0", edits, FEED_SCHEMAS["sale_corrections"]
    )
    assert run("stream", "corrections", edits_dir) == 0
    resent_row = FIRST_RESENT_ID + 1, 5
    assert run_and_reconcile(
        "stream", "star", write_feed_file("2", (m_id, 1), (8, 4))
    ) == [(7, 3), (8, 4), (w_id, 6), resent_row]

    assert run_and_reconcile("refresh", write_landing_file("a.xlsx", 9)) == [
        (w_id, 6),
        (a_id, 9),
        resent_row,
    ]
    audit_trail = rows(
        warehouse.table(SUPERSEDED_SALES), "row_id", "units_sold", "cause"
    )
    assert audit_trail == [(m_id, 1, "resend"), (w_id, 2, "upsert")]


def test_refresh_writes_to_configured_database(spark, run, result, landing, configure):
    target = Database.embedded(spark)
    configure({f"{SETTING_PREFIX}url": target.url})
    assert run("refresh", landing, "--jdbc") == 0
    assert read_jdbc(spark, target, FACT_TABLE).count() == 2
    assert ("revenue", 400) in rows(result("dashboard", "--jdbc"), "tile", "total")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["load", "/no/such/folder"], "no such file or folder"),
        (["load-text", "/no/such/folder"], "no such file or folder"),
        (["stream", "raw", "/no/such/folder"], "no such file or folder"),
        (["sql", "SELECT * FROM absent"], "TABLE_OR_VIEW_NOT_FOUND"),
        (["transform"], "no table raw.sales_raw"),
        (["transform", "--jdbc"], "needs the setting"),
        (["sql", "DROP TABLE region"], "not a single valid query"),
    ],
)
def test_failed_job_returns_nonzero_exit_code(run, caplog, arguments, message):
    assert run(*arguments) == 1
    assert message in caplog.text


def test_help_describes_each_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"\n{name}: " in help_text for name in cli.RAW_REPORTS | cli.SALES_REPORTS
    )
