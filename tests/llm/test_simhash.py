import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.errors import ConfigurationError
from starmart.llm import queries
from starmart.llm.golay import generate_fuzzy_keys, find_neighbor_indices
from starmart.llm.simhash import find_similarity_edges, drop_near_duplicates
from tests.llm.support import (
    make_docs_df,
    null_last,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import frame, sort_rows, find_connected_components, rows


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_groups(fingerprints, max_distance: int = 3) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def brute_force_simhash_groups(docs: list[tuple]) -> list[tuple]:
    """Return (doc_id, hex fingerprint, smallest doc_id in its group) for each row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    group_ids = {
        fp: min(group)
        for group in find_near_duplicate_groups(fp for _, fp in fingerprints)
        for fp in group
    }
    canonical_ids = {}
    for doc_id, fp in sorted(fingerprints, key=lambda row: null_last(row[0])):
        canonical_ids.setdefault(group_ids.get(fp, fp), doc_id)
    return [
        (doc_id, f"{fp:016x}", canonical_ids[group_ids.get(fp, fp)])
        for doc_id, fp in fingerprints
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = sort_rows(brute_force_simhash_groups(read_sample_rows(corpus_dir)))
    assert rows(queries.simhash_near_dedup(spark, corpus_dir)) == expected


def test_golay_decoding_returns_one_or_six_indices():
    words = np.random.default_rng(0).integers(2**23, size=20_000)
    assert set((find_neighbor_indices(words) >= 0).sum(axis=1)) == {1, 6}


@pytest.mark.parametrize("seed", range(6))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    original = np.uint64(random.Random(seed).getrandbits(64) if seed else 0)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    original_keys, _ = generate_fuzzy_keys(np.array([original]).view(np.int64))
    keys, source_indices = generate_fuzzy_keys(
        (original ^ np.array(flip_masks, np.uint64)).view(np.int64)
    )
    assert len(set(source_indices[np.isin(keys, original_keys)])) == len(flip_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = generate_fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, size=20_000)
    )
    assert len(keys) < 50 * 20_000 and len(keys) - len(np.unique(keys)) < 20


@pytest.mark.parametrize(("distance", "part_size"), [(3, 1024), (3, 5), (1, 5)])
def test_edges_preserve_connectivity_of_dense_clusters_and_chains(
    spark, configure, distance, part_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(1)
    center = -rng.getrandbits(63)
    cluster = {
        center ^ sum(1 << b for b in rng.sample(range(63), n % 6)) for n in range(300)
    }
    fingerprints = cluster | {2**bit - 1 for bit in range(0, 60, 3)}
    fingerprints_df = frame(
        spark, [{"fingerprint": fp} for fp in fingerprints], "fingerprint long"
    )
    edges = rows(find_similarity_edges(fingerprints_df, distance, part_size))
    assert find_connected_components(edges) == find_near_duplicate_groups(
        fingerprints, distance
    )


def test_rejects_max_distance_above_golay_limit(spark):
    with pytest.raises(ConfigurationError):
        find_similarity_edges(spark.range(1).toDF("fingerprint"), max_distance=4)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    input_rows = [
        (3, text),
        (2, text + " more"),
        (None, text),
        (4, other_text),
        (4, other_text),
        (6, ""),
        (5, None),
    ]
    docs_df = make_docs_df(spark, input_rows, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (2, text + " more"),
        (4, other_text),
        (5, None),
    ]
