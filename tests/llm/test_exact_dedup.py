import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starmart.equivalents import read_equivalent_sql
from starmart.llm import queries
from starmart.llm.corpus import salted_join
from starmart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import make_docs_df, null_last, read_sample_rows
from tests.support import assert_same_rows, connect_duckdb, sort_rows, rows


def test_query_matches_brute_force(spark, corpus_dir):
    groups, expected = defaultdict(list), []
    for doc_id, text in read_sample_rows(corpus_dir):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    for normalized_text, members in groups.items():
        canonical = min(members, key=lambda member: (-member[1], null_last(member[0])))
        digest = sha256(normalized_text.encode()).hexdigest()
        expected += [
            (row[0], canonical[0], len(members), row == canonical, digest)
            for row in members
        ]
    assert rows(queries.exact_dedup(spark, corpus_dir)) == sort_rows(expected)


def test_query_matches_equivalent_sql(spark, data_dir):
    sql = read_equivalent_sql(queries.exact_dedup)
    assert_same_rows(
        queries.exact_dedup(spark, data_dir), connect_duckdb(data_dir), sql
    )


@pytest.mark.parametrize("hash_bytes", [0, 16])
def test_keeps_smallest_id_despite_hash_collisions(spark, hash_bytes):
    docs_df = make_docs_df(
        spark, [(4, "a"), (2, "a"), (None, "a"), (3, "a "), (1, "b"), (5, None)]
    )
    result_df = exact_duplicates(docs_df, hash_bytes=hash_bytes)
    assert rows(result_df.drop("digest")) == [
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 2, 3, False),
        (5, 5, 1, True),
        (None, 2, 3, False),
    ]


def test_drop_exact_duplicates_keeps_one_row_per_group(spark):
    input_rows = [
        (4, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (5, None),
        (6, ""),
    ]
    docs_df = make_docs_df(spark, input_rows, clashing=True)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [(2, "a"), (5, None), (None, "b")]
    assert drop_exact_duplicates(make_docs_df(spark, [])).isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(16_000).withColumn("key", col("id") % 1000 == 0)
    joined_df = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 5000
