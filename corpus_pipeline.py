"""Turn raw documents into training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, regardless of name. Every stage processes texts without truncation, treats null text as
empty, sorts null ids last, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.files import literal
from starmart.llm.corpus import update_char_counts
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.line_dedup import drop_shared_lines
from starmart.llm.quality import drop_low_quality
from starmart.llm.queries import encode_documents, train_quality_model
from starmart.llm.simhash import drop_near_duplicates
from starmart.scratch import new_scratch_path
from starmart.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Identical texts get the same prediction, and documents scoring exactly at the threshold are
    kept. If no document is labelled as low quality, all are kept.
    """
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document, and recompute `n_chars`.

    No rows are dropped, even if their text becomes empty. Rows with the same id count as one
    document.
    """
    return update_char_counts(drop_shared_lines(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Only one row is kept even if that row is duplicated. Documents with no words form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark passage.

    Empty texts are kept, duplicate rows get the same result, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    A text with no words yields no ids and the digests of empty input.
    """
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(literal(f"{scratch_dir}/{name}"))
    return docs
