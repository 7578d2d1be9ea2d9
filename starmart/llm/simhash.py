"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Identical fingerprints are deduplicated before any comparison. The distinct fingerprints are
bucketed by fuzzy key, and candidate pairs in each bucket are verified by Hamming distance. Each
task emits only a spanning forest of its edges, so a dense cluster never expands into all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, count, struct
from xxhash import xxh64_intdigest

from starmart.errors import ConfigurationError
from starmart.llm.arrays import (
    slice_by_bytes,
    get_binary_buffers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_words,
)
from starmart.llm.corpus import (
    select_rows_by_key,
    doc_id_sort_fields,
    row_key,
    salted_join,
    sanitize_text,
)
from starmart.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from starmart.operators.components import connected_components, merge_local_components
from starmart.scratch import checkpoint

SHINGLE_WORDS = 3
# Buckets with more fingerprints than this are split into parts, which are compared pairwise.
PART_SIZE = 1024

_SEED = 42
_SLICE_BYTES = 1 << 20


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text column as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in slice_by_bytes(texts, _SLICE_BYTES):
            fingerprints[chunk] = _majority_bits(
                *_hash_shingles(texts[chunk], shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Fingerprints are connected if they differ in at most `max_distance` bits. Null, empty and blank
    texts all have fingerprint zero, so they share a cluster. Texts are never truncated, and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _add_fingerprints(docs, shingle_words)
    clustered = salted_join(
        fingerprints,
        _find_representatives(fingerprints, max_distance),
        ["fingerprint"],
        "first",
    )
    return clustered.selectExpr(
        "first.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster, choosing the smallest id."""
    representatives = _find_representatives(
        _add_fingerprints(docs, shingle_words), max_distance
    )
    return select_rows_by_key(
        docs, representatives.filter("leads").select("leader.row_key")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return similarity edges (`a`, `b`) between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigurationError(
            f"Golay keys cover distances of up to {MAX_DISTANCE} bits"
        )

    def add_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = generate_fuzzy_keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch(list(columns), ["key", "fingerprint"])

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, members in _iter_complete_buckets(batches):
            yield _build_spanning_edges(buckets, members, max_distance)

    keyed = fingerprints.select("fingerprint").mapInArrow(
        add_fuzzy_keys, "key long, fingerprint long"
    )
    part_counts = keyed.groupBy("key").agg(ceil(count("*") / part_size).alias("parts"))
    with_part_counts = keyed.join(
        checkpoint(part_counts.filter("parts > 1")), "key", "left"
    ).fillna({"parts": 1})
    # Give each pair of parts of an oversized bucket its own bucket, so no candidate is missed.
    part_pairs = with_part_counts.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0L, parts - 1)) AS other",
    ).filter("own != other OR parts = 1")
    bucketed = part_pairs.selectExpr(
        "xxhash64(key, least(own, other), greatest(own, other)) AS bucket",
        "fingerprint",
    )
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(verify_candidates, "a long, b long").distinct()


def _add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `fingerprint` and sort key `first`, which is lowest for the row to keep."""
    simhash = compute_simhash(sanitize_text(), shingle_words).alias("fingerprint")
    return checkpoint(
        docs.select(simhash, struct(*doc_id_sort_fields(), row_key()).alias("first"))
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to its cluster's representative row, `leader`.

    `leads` is true for the representative's own fingerprint.
    """
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("first").alias("first"))
    )
    components = connected_components(find_similarity_edges(distinct, max_distance))
    clustered = checkpoint(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        clustered, representatives, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    return distinct.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(leader, first) AS leader",
        "coalesce(leader, first) <=> first AS leads",
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count for each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    data, word_starts = get_binary_buffers(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    start_idx = concat_ranges(offsets[:-1], counts)
    stop_idx = start_idx + np.repeat(np.minimum(n_words, shingle_words), counts)
    text_bytes = data.tobytes()
    spans = zip(
        word_starts[start_idx].tolist(),
        (word_starts[stop_idx] - 1).tolist(),
        strict=True,
    )
    return (
        np.array([xxh64_intdigest(text_bytes[a:b], _SEED) for a, b in spans], "<u8"),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the strict bitwise majority of each run of hashes, given run lengths `counts`."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bin_offsets = offsets_to_parent_indices(lengths_to_offsets(counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into 2 x N (bucket, fingerprint) arrays without splitting a bucket."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _build_spanning_edges(
    buckets: np.ndarray, members: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints pairwise within buckets and link each to its component's minimum."""
    offsets = find_run_offsets(buckets)
    bucket_end = np.repeat(offsets[1:], np.diff(offsets))
    nodes, node_idx = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(members))
    for step in range(1, np.diff(offsets).max(initial=0)):
        rows = rows[rows + step < bucket_end[rows]]
        distances = np.bitwise_count(
            (members[rows] ^ members[rows + step]).view(np.uint64)
        )
        matches = rows[distances <= max_distance]
        roots = merge_local_components(
            roots, np.array([node_idx[matches], node_idx[matches + step]])
        )
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_child], "b": nodes[roots[is_child]]})
