"""A corpus that is tokenized once and reused across the passes of an n-gram model.

It is stored in the shared scratch directory as size-bounded chunks. Each chunk's distinct n-grams
are looked up in a table, and the results are then cogrouped with the chunk.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from starmart.files import literal
from starmart.llm.arrays import (
    split_batches_by_bytes,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
    split_words,
)
from starmart.llm.corpus import sanitize_text
from starmart.llm.packed_tables import (
    Columns,
    PackedTable,
    lookup_keys,
    block_schema,
    to_blocks,
    unpack_values,
)
from starmart.scratch import new_scratch_path
from starmart.session import defaults

CHUNK_BYTES = 8 << 20

# Words never contain whitespace, so these sentinel tokens are distinct from every real word.
_BEGIN = xxh3_64_intdigest(" begin")
_END = xxh3_64_intdigest(" end")
# Each pass materializes its output, after which its shuffle files can be cleaned up.
_PASS_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class NgramSpec(NamedTuple):
    """A window of `length` tokens ending at each token, or at the previous token if `before`."""

    length: int
    before: bool = False


class Chunk:
    """A batch of whole documents in a task, each tokenized as its words plus an end token."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.training = row["training"].flatten().to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"].flatten().to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.learned = self.training.repeat(self.lengths)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_buffer()), np.uint8
        )
        token_ids = byte_planes.reshape(4, -1).T.ravel().view(np.uint32)
        self._tokens = np.frombuffer(row["words"][0].as_py(), np.uint64)[token_ids]

    def keys(self, spec: NgramSpec) -> np.ndarray:
        """Return the 64-bit hash of each token's n-gram, padding documents with begin tokens."""
        keys = tokens = self._previous(self._tokens) if spec.before else self._tokens
        for _ in range(spec.length - 1):
            tokens = self._previous(tokens)
            keys = (keys ^ keys >> 29) * np.uint64(0xBF58476D1CE4E5B9) + tokens
        return keys

    def _previous(self, tokens: np.ndarray) -> np.ndarray:
        shifted = np.roll(tokens, 1)
        shifted[self.starts] = _BEGIN
        return shifted


# Values looked up from each table, aligned with the tokens of a chunk.
NgramStats = Mapping[NgramSpec, Columns]


class NgramCorpus:
    """The documents in `docs_df`, tokenized on ASCII whitespace with A-Z lowercased.

    Models are fitted on the documents where `training` is true, or on all documents by default.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        training: Column | None = None,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_encode_chunk, split_batches_by_bytes(batches, chunk_bytes))

        self.spark = docs_df.sparkSession
        is_training = lit(True) if training is None else training.eqNullSafe(True)
        texts_df = docs_df.select(
            "doc_id", is_training.alias("training"), sanitize_text().alias("text")
        )
        self.id_type = texts_df.dtypes[0][1]
        doc_schema = f"doc_ids array<{self.id_type}>, training array<boolean>, lengths array<long>"
        chunks_df = texts_df.mapInArrow(
            encode_chunks, f"{doc_schema}, words binary, tokens binary"
        )
        indexed_df = chunks_df.withColumn("chunk", monotonically_increasing_id())
        self._folder = new_scratch_path(self.spark, "ngrams")
        self._answers: dict[tuple[NgramSpec, PackedTable], DataFrame] = {}
        self.chunks = materialize(indexed_df, f"{self._folder}/chunks")

    def count_tokens(self) -> int:
        """Count the tokens across all documents."""
        return self.chunks.select(explode("lengths")).agg(F.sum("col")).first()[0] or 0

    def map(self, func: Callable[[Chunk], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply a function to every chunk."""

        def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield func(Chunk(batch.slice(i, 1)))

        return self.chunks.mapInArrow(map_chunks, schema)

    def map_with(
        self,
        tables: Mapping[NgramSpec, PackedTable],
        func: Callable[[Chunk, NgramStats], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply a function to every chunk and its per-token values looked up from `tables`."""
        layouts = [(spec, table.layout) for spec, table in tables.items()]

        def apply_with_stats(row: pa.Table, results: pa.Table) -> pa.Table:
            chunk, stats = Chunk(row.to_batches()[0]), {}
            for table_id, (spec, layout) in enumerate(layouts):
                blocks = results.filter(pc.equal(results["table"], table_id)).sort_by(
                    "shard"
                )
                values = unpack_values(blocks.combine_chunks().to_batches()[0], layout)
                key_indices = np.unique_inverse(chunk.keys(spec)).inverse_indices
                stats[spec] = {
                    name: column[key_indices] for name, column in values.items()
                }
            return pa.table(func(chunk, stats))

        result_dfs = [
            self._ask(spec, table).withColumn("table", lit(table_id))
            for table_id, (spec, table) in enumerate(tables.items())
        ]
        results_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
        )
        cogrouped = self.chunks.groupBy("chunk").cogroup(results_df.groupBy("chunk"))
        return cogrouped.applyInArrow(apply_with_stats, schema)

    def _ask(self, spec: NgramSpec, table: PackedTable) -> DataFrame:
        """Look up every chunk's n-grams in a table, materializing the results for reuse."""
        n_shards = table.n_shards

        def build_requests(chunk: Chunk) -> pa.RecordBatch:
            keys = np.sort(chunk.keys(spec))
            blocks = to_blocks(keys[find_run_offsets(keys)[:-1]], {}, n_shards)
            return blocks.append_column("chunk", pa.repeat(chunk.number, len(blocks)))

        if (spec, table) not in self._answers:
            results_df = lookup_keys(
                table, self.map(build_requests, f"{block_schema({})}, chunk long")
            )
            path = f"{self._folder}/answers-{len(self._answers)}"
            self._answers[spec, table] = materialize(results_df, path)
        return self._answers[spec, table]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with few, large rows to a new Parquet directory and read it back."""
    options = {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    with defaults(df.sparkSession, _PASS_SETTINGS):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def _encode_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a batch as its distinct word hashes and an index into them per token."""
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array([_END, *map(xxh3_64_intdigest, vocabulary)], np.uint64)
    token_ids = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], 0)
    # Byte planes compress well because frequent words appear early and get small ids.
    byte_planes = token_ids.view(np.uint8).reshape(-1, 4).T.tobytes()
    batch_offsets = np.array([0, len(batch)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(batch["doc_id"], batch_offsets),
            "training": to_list_array(batch["training"], batch_offsets),
            "lengths": to_list_array(np.diff(offsets) + 1, batch_offsets),
            "words": [hashes.tobytes()],
            "tokens": [zstandard.compress(byte_planes, 1)],
        }
    )
