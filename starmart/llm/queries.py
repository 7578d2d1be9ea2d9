"""Queries that run each corpus operator with production parameters on a folder of Parquet tables.

Where an operator returns full texts or token ids, the query reports their sizes and digests.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starmart.llm import quality
from starmart.llm.arrays import to_binary_array, get_list_offsets
from starmart.llm.bpe import BpeCodec
from starmart.llm.corpus import in_fold, resolve_tokenizer_path
from starmart.llm.decontamination import find_leaks
from starmart.llm.exact_dedup import exact_duplicates, without_white_space
from starmart.llm.html_text import extract_pages
from starmart.llm.katz import fit_katz, score_katz
from starmart.llm.line_dedup import dedup_lines
from starmart.llm.ngram_corpus import NgramCorpus
from starmart.llm.pii import find_pii
from starmart.llm.pii_labelers import BASE_PATTERNS
from starmart.llm.simhash import find_near_duplicates
from starmart.llm.token_store import read_tokens, write_tokens
from starmart.scratch import new_scratch_path
from starmart.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 0
# Holdout sets excluded from training, as (number of folds, fold index).
QUALITY_HOLD_OUT = 4, 2
LANGUAGE_HOLD_OUT = 7, 2


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing matches as `item:start:end:edits`."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        _format_struct_array(col("leaks"), "item_id", "start", "end", "edits").alias(
            "leaks"
        ),
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLD_OUT))
    return quality.fit_quality(docs, labels)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, train_quality_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        in_fold(*QUALITY_HOLD_OUT).alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, choosing the longest of each to keep."""
    docs = read_table(spark, data_dir, "documents")
    groups = exact_duplicates(docs, normalize=without_white_space, merit=length)
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length."""
    extracted = extract_pages(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids, then read back each document's offset, token count and checksum."""

    def with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            packed = to_binary_array(
                ids.flatten().to_numpy().view("<u4"), get_list_offsets(ids)
            )
            checksums = pa.array(
                [zlib.crc32(value.as_buffer()) for value in packed], pa.int64()
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_tokens(spark, output_dir).mapInArrow(with_checksums, schema)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model fitted on the training split."""
    corpus = NgramCorpus(
        read_table(spark, data_dir, "documents"), ~in_fold(*LANGUAGE_HOLD_OUT)
    )
    model = fit_katz(corpus, new_scratch_path(spark, "katz"))
    return score_katz(corpus, model).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimates.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as `kind:start:end`, with counts and a digest of base spans."""
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        sha2(_format_struct_array(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(spans, "kind", "start", "end").alias("spans"),
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the ids and decoded text."""
    return (
        BpeCodec(docs, resolve_tokenizer_path(WORD_TOKENIZER))
        .round_trip(docs)
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2("id_bytes", 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
            "ids",
        )
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report its token count and both digests."""
    return encode_documents(read_table(spark, data_dir, "documents")).drop("ids")


def _format_struct_array(records: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and structs with commas."""
    formatted = transform(
        records, lambda record: concat_ws(":", *(record[f] for f in fields))
    )
    return array_join(formatted, ",")
