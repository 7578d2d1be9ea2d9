"""Token ids for training, stored as Parquet list columns in ascending order of `doc_id`.

    <store_dir>/tokens     doc_id, shard, offset, n_tokens, ids     one file per shard
    <store_dir>/manifest   shard, shard_start, shard_tokens         written last

Each shard covers a range of document ids, and `offset` is a document's token offset within its
shard. Token ids are dictionary-encoded and the other columns are delta-encoded. Row groups and
pages are small and indexed, so selective reads of documents, tokens or metadata skip most data.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from starmart.files import literal
from starmart.llm.arrays import split_batches_by_bytes, get_list_offsets, to_list_array
from starmart.llm.cached_encoder import CachedEncoder
from starmart.llm.corpus import select_texts
from starmart.sources.tables import read_parquet

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 128 << 10

_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SLICE_BYTES = 1 << 20


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Tokenize each text, append `end_id`, and write a new token store to `store_dir`.

    No other special tokens are added, so null or empty text encodes to just `end_id`. Duplicate
    rows are preserved. Rows with the same `doc_id` are ordered by text hash, and null ids sort last.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, so this also caches the encoder per worker.
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in (cache := tokenizer_broadcast.value):
            cache["encoder"] = CachedEncoder(cache["definition"])
        encoder = cache["encoder"]
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            ids = _append_end_id(encoder.encode(batch["text"]), end_id)
            offsets = tokens_written + get_list_offsets(ids)
            tokens_written = offsets[-1]
            columns = [
                np.full(len(ids), shard, np.int32),
                offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            names = ["doc_id", "shard", "offset", "n_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"], *columns], names)

    # Sort before encoding: a global sort samples its input, which would run the encoder twice.
    texts = select_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ids.list.element": "true",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.row.count.limit": 1024,
    }
    sorted_texts.mapInArrow(encode_shard, _SCHEMA).write.options(**options).parquet(
        f"{store_dir}/tokens"
    )

    shard_sizes = (
        _tokens(spark, store_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(
        f"{store_dir}/manifest"
    )


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Column pruning and filters on `doc_id` or `n_tokens` are pushed down to the Parquet scan.
    """
    return _add_global_offsets(
        _tokens(spark, store_dir), _read_manifest(spark, store_dir)
    )


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets [`start`, `stop`), with the schema of `read_tokens`."""
    manifest = _read_manifest(spark, store_dir).filter(
        f"greatest(shard_start, {start:d}) < least(shard_start + shard_tokens, {stop:d})"
    )
    bounds = manifest.agg(F.min("shard"), F.max("shard"), F.max("shard_start")).first()
    first_shard, last_shard, last_shard_start = (value or 0 for value in bounds)
    candidates = _tokens(spark, store_dir).filter(
        f"shard BETWEEN {first_shard} AND {last_shard} AND (shard < {last_shard} OR offset < {stop - last_shard_start})"
    )
    overlapping = _add_global_offsets(candidates, manifest).filter(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    slice_start = f"greatest(start, {start})"
    slice_stop = f"least(start + n_tokens, {stop})"
    return overlapping.selectExpr(
        "doc_id",
        f"{slice_start} AS start",
        f"{slice_stop} - {slice_start} AS n_tokens",
        f"slice(ids, int({slice_start} - start) + 1, int({slice_stop} - {slice_start})) AS ids",
    )


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = get_list_offsets(ids)
    terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
    return to_list_array(terminated_ids, offsets + np.arange(len(offsets)))


def _tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_parquet(spark, literal(f"{store_dir}/tokens"))


def _read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_parquet(spark, literal(f"{store_dir}/manifest"))


def _add_global_offsets(tokens: DataFrame, manifest: DataFrame) -> DataFrame:
    # The manifest is small enough to broadcast: it has one row per write task.
    joined = tokens.join(broadcast(manifest), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )
