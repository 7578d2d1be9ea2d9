"""Detect benchmark contamination in training documents, including partial and fuzzy matches.

Benchmark items are broadcast in size-bounded blocks, with long items split into overlapping chunks.
Each block takes one scan of the documents, which are not shuffled for the search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    length,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
)

from starmart.errors import ConfigurationError
from starmart.llm.arrays import (
    split_batches_by_bytes,
    get_binary_buffers,
    lengths_to_offsets,
)
from starmart.llm.corpus import WHITESPACE, row_key, sanitize_text, wrap_rows
from starmart.llm.qgrams import SENTINEL_CODE_POINT, PassageIndex
from starmart.operators.joins import lookup
from starmart.operators.numbering import add_row_numbers
from starmart.scratch import checkpoint

_SLICE_BYTES = 1 << 21
# Maximum chunk length, as a multiple of the passage length.
_PASSAGES_PER_CHUNK = 16
_CHUNK_COLUMNS = ["item_id", "piece", "opens", "closes"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents to benchmark items. Case and whitespace are normalized.

    Attributes:
        passage_chars: Sliding window length. Every substring of this length in a longer item is a
            passage, and a match on any passage counts as a leak.
        edit_rate: Insertions, deletions and substitutions allowed per passage character, capped so
            that at least one of the passage's q-grams stays intact.
        q: Number of characters in a q-gram.
        min_chars: Minimum item length. Shorter items, including null and empty ones, are ignored
            unless they match through `run_words`.
        chars_per_scan: Number of benchmark characters collected and broadcast at once. A block may
            exceed this by less than one chunk.
        run_words: Word n-gram size. An exact match on this many consecutive words of an item also
            counts as a leak, regardless of its length in characters.
    """

    passage_chars: int = 80
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 30
    chars_per_scan: int = 2_000_000
    run_words: int = 13

    def __post_init__(self):
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ConfigurationError("expected 1 <= q <= min_chars <= passage_chars")
        if self.q >= 2 * self.run_words:
            raise ConfigurationError(
                "expected q < 2 * run_words, so that each run holds a q-gram"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` sorted by `item_id` for each row.

    `benchmark` has the columns `item_id` and `text`; duplicate items count once. Each leak has the
    `item_id`, the `start` and exclusive `end` (in code points) of the span covering all matches of
    that item, and the `edits` of the closest match. Null or empty texts and an empty benchmark
    produce no leaks. Texts are searched in full regardless of length, and duplicate rows are each
    reported. Other columns are ignored, and empty `docs` returns no rows.
    """
    leak = struct("item_id", "start", "end", "edits")
    matches_by_row = _match_benchmark(docs, benchmark, config).groupBy("row_key")
    leaks_df = matches_by_row.agg(sort_array(collect_list(leak)).alias("leaks"))
    return (
        docs.select("doc_id", row_key())
        .join(leaks_df, "row_key", "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "nvl(leaks, array()) AS leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_leaks` flags as contaminated."""
    contaminated_df = (
        _match_benchmark(docs, benchmark, config).select("row_key").distinct()
    )
    return lookup(
        wrap_rows(docs), contaminated_df, ["row_key"], how="left_anti"
    ).select("row.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per matching (`row_key`, `item_id`) pair."""
    chunks_df = add_row_numbers(
        _pieces(benchmark, config), "number", _CHUNK_COLUMNS, {"so_far": "n_chars"}
    )
    block_col = expr(f"(so_far - n_chars) div {config.chars_per_scan}")
    block_ids = [
        block_id for (block_id,) in chunks_df.select(block_col).distinct().collect()
    ]
    texts_df = docs.select(row_key(), sanitize_text().alias("text"))
    scans = [
        _scan_block(texts_df, chunks_df.filter(block_col == block_id), config)
        for block_id in block_ids or [0]
    ]
    return _merge_matches(reduce(DataFrame.union, scans))


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    return matches_df.groupBy("row_key", "item_id").agg(*aggs)


def _pieces(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Normalize whitespace and split long items into chunks that overlap by at least one passage.

    `opens` and `closes` flag the first and last chunk of an item.
    """
    size = _PASSAGES_PER_CHUNK * config.passage_chars
    normalized_text = trim(regexp_replace(sanitize_text(), f"[{WHITESPACE}]+", " "))
    items_df = benchmark.select("item_id", normalized_text.alias("text"))
    last_start = f"greatest(length(text) - {size}, 0)"
    stride = size - config.passage_chars
    starts_expr = f"explode(array_append(sequence(0, {last_start}, {stride}), {last_start})) AS start"
    has_ngram = F.size(split("text", " ", config.run_words)) == config.run_words
    exploded_df = items_df.filter(
        (length("text") >= config.min_chars) | has_ngram
    ).selectExpr("*", starts_expr)
    chunk_expr = f"substring(text, start + 1, {size}) AS piece"
    chunks_df = exploded_df.selectExpr(
        "item_id", chunk_expr, "start = 0 AS opens", f"start = {last_start} AS closes"
    )
    return (
        chunks_df.filter("piece != ''")
        .distinct()
        .withColumn("n_chars", length("piece"))
    )


def _scan_block(
    texts_df: DataFrame, block_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Broadcast one block of benchmark chunks and return the leaks found in `texts_df`."""
    chunks = block_df.select(_CHUNK_COLUMNS).toArrow()
    broadcast_chunks = texts_df.sparkSession.sparkContext.broadcast(chunks)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, chunk_texts, *boundary_flags = (
            column.combine_chunks() for column in broadcast_chunks.value.columns
        )
        code_points, offsets = _to_lowercase_code_points(chunk_texts)
        ngram_spans = _find_word_ngram_spans(
            code_points, offsets, *map(np.array, boundary_flags), config
        )
        edit_rates = config.edit_rate * (np.diff(offsets) >= config.min_chars)
        index = PassageIndex(
            code_points,
            offsets,
            config.q,
            edit_rates,
            config.passage_chars,
            ngram_spans,
        )
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            for row, passage, *match_columns in _iter_matches(batch["text"], index):
                columns = [
                    batch["row_key"].take(row),
                    item_ids.take(index.items[passage]),
                    *match_columns,
                ]
                yield pa.record_batch(
                    columns, ["row_key", "item_id", "start", "end", "edits"]
                )

    dtypes = dict(texts_df.dtypes + block_df.dtypes)
    schema = f"row_key {dtypes['row_key']}, item_id {dtypes['item_id']}"
    input_df = texts_df if chunks.num_rows else texts_df.limit(0)
    matches_df = input_df.mapInArrow(
        search_batches, f"{schema}, start long, end long, edits long"
    )
    leaks_df = checkpoint(_merge_matches(matches_df))
    broadcast_chunks.unpersist()
    return leaks_df


def _find_word_ngram_spans(
    code_points: np.ndarray,
    offsets: np.ndarray,
    is_first_chunk: np.ndarray,
    is_last_chunk: np.ndarray,
    config: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all n-grams of `run_words` words shorter than a passage."""
    spaces = np.flatnonzero(code_points == ord(" "))
    ends = np.sort(np.r_[spaces, offsets[1:]])[config.run_words - 1 :]
    starts = np.sort(np.r_[offsets[:-1], spaces + 1])[: len(ends)]
    chunk_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    # Chunking may split a word, so skip n-grams touching a split. The adjacent chunk has them intact.
    min_start = (offsets[:-1] + ~is_first_chunk)[chunk_idx]
    max_end = (offsets[1:] - ~is_last_chunk)[chunk_idx]
    is_valid = (
        (starts >= min_start)
        & (ends <= max_end)
        & (ends - starts < config.passage_chars)
    )
    return starts[is_valid], ends[is_valid]


def _iter_matches(
    texts: pa.Array, index: PassageIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row, passage, start, end, edits) arrays, with positions in the original texts."""
    # Concatenate the texts for one search, with sentinel gaps too wide for any edit budget to span.
    gap = index.half_band
    code_points, offsets = _to_lowercase_code_points(
        pc.binary_join_element_wise(texts.cast("string"), "", "." * gap)
    )
    code_points[offsets[1:, None] - 1 - np.arange(gap)] = SENTINEL_CODE_POINT
    code_points[(code_points >= ord("\t")) & (code_points <= ord("\r"))] = ord(" ")
    is_space = code_points == ord(" ")
    source_positions = np.flatnonzero(np.r_[True, ~(is_space[1:] & is_space[:-1])])
    for passage, start, end, edits in index.search(code_points[source_positions]):
        start = source_positions[start]
        end = source_positions[end - 1] + 1
        row = np.searchsorted(offsets, start + gap, "right") - 1
        row_start = offsets[row]
        row_end = offsets[row + 1] - gap
        yield row, passage, np.maximum(start, row_start) - row_start, np.minimum(
            end, row_end
        ) - row_start, edits


def _to_lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points (mapped one-to-one) and the offsets of each text."""
    data, _ = get_binary_buffers(pc.utf8_lower(texts))
    code_points = np.frombuffer(bytearray(str(data, "utf-8"), "utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
