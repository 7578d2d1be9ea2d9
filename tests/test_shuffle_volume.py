"""Jobs that change few sales must not shuffle the whole table. The long names are synthetic."""

import random
from contextlib import suppress
from pathlib import Path

from starmart.plans import repair
from starmart.plans.corrections import apply_corrections
from starmart.plans.cycle import apply_changes
from starmart.quality.repairs import without_repeats
from starmart.schema import RAW_TABLE
from starmart.scratch import BROADCAST_SETTING
from tests.support import (
    RESENT_SCHEMA,
    make_edit,
    create_corrections_df,
    frame,
    make_raw_df,
    make_resent_line,
    rows,
    make_sale,
)

N_SALES = 4000
NAMES = [random.Random(seed).randbytes(2000).hex() for seed in range(30)]
LABEL_BYTES = N_SALES * len(NAMES[0])


def make_large_label_sales() -> list[dict]:
    """Return distinct sales whose size is dominated by one label that a shuffle cannot compress."""
    return [
        make_sale(n, units_sold=n, retailer=NAMES[n % len(NAMES)])
        for n in range(N_SALES)
    ]


def write_single_partition(warehouse, sales: list[dict]):
    with warehouse.draft() as draft:
        return draft.replace(RAW_TABLE, make_raw_df(warehouse.spark, sales).coalesce(1))


def measure_shuffle_bytes(spark, job) -> tuple:
    """Run a job and return its result and the size in bytes of the shuffle files it wrote."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = job()
    total_bytes = 0
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return result, total_bytes


def test_deduplication_does_not_shuffle_unique_sales(spark, warehouse, as_if_large):
    sales = make_large_label_sales()
    raw_df = write_single_partition(
        warehouse, [*sales, {**sales[0], "row_id": N_SALES, "src_file": "b.xlsx"}]
    )
    deduplicated_rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows(
            without_repeats(raw_df), "row_id", "retailer", "n_copies", "n_files"
        ),
    )
    unique_rows = [(row["row_id"], row["retailer"], 1, 1) for row in sales[1:]]
    assert deduplicated_rows == [(0, NAMES[0], 2, 2), *unique_rows]
    assert shuffle_bytes < LABEL_BYTES / 4


def test_corrections_do_not_shuffle_unchanged_sales(spark, warehouse, as_if_large):
    write_single_partition(warehouse, make_large_label_sales())
    edits = create_corrections_df(
        spark,
        [make_edit(7, 0, 1, "delete"), make_edit(8, 1, 1), make_edit(9, N_SALES, 1)],
    )
    with warehouse.draft() as draft:
        _, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: apply_corrections(draft, edits)
        )
    unchanged_rows = [(n, None) for n in range(2, N_SALES)]
    assert rows(draft.table(RAW_TABLE), "row_id", "change_id") == [
        (1, 8),
        *unchanged_rows,
        (N_SALES, 9),
    ]
    assert shuffle_bytes < LABEL_BYTES / 4


def test_applying_resent_file_does_not_shuffle_all_labels(spark, warehouse):
    sales = make_large_label_sales()
    sales[1] |= {"src_file": "b.xlsx"}
    sales[2] |= {"product": "Skis", "price_per_unit": 99}
    write_single_partition(warehouse, sales)
    resent_line = make_resent_line(
        1, 1, src_file="b.xlsx", product="Skis", price_per_unit=7, units_sold=1
    )
    changes = (
        make_raw_df(spark, [make_sale(N_SALES, units_sold=N_SALES)]),
        create_corrections_df(
            spark, [make_edit(1, 0, 1, price_per_unit=3, units_sold=0)]
        ),
        frame(spark, [resent_line], RESENT_SCHEMA),
    )
    star, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: apply_changes(warehouse, *changes)
    )
    facts = rows(star.sales_transaction, "transaction_id", "units_sold")
    assert facts == [(n + 1, n) for n in range(N_SALES + 1)]
    assert rows(star.product) == [("Shoes", 3, 1), ("Skis", 7, 2)]
    assert star.retailer.count() == len(NAMES) + 1
    assert shuffle_bytes < LABEL_BYTES / 4


def test_region_imputation_does_not_shuffle_sales_with_a_region(
    spark, warehouse, configure
):
    configure({BROADCAST_SETTING: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales = make_large_label_sales()
    write_single_partition(
        warehouse, [*({**row, "region": None} for row in sales[:50]), *sales[50:]]
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: repair.repair_and_publish(warehouse)
    )
    repaired_labels = rows(warehouse.table(repair.REPAIRED_LABELS))
    assert repaired_labels == [(n, "region", None, "West") for n in range(50)]
    assert (
        rows(warehouse.table(repair.REPAIRED_SALES), "region") == [("West",)] * N_SALES
    )
    assert shuffle_bytes < LABEL_BYTES / 4
