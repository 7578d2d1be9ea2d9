"""Export jobs that write the output of a corpus operator: cleaned documents, token ids or a model.

Each job reads a directory of Parquet tables and writes to a new directory, `output`. Documents keep
all their columns, so the output of one job can be the `documents` table of the next.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import length

from starmart.llm.bpe import BpeCodec
from starmart.llm.corpus import update_char_counts, resolve_tokenizer_path
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.exact_dedup import drop_exact_duplicates, without_white_space
from starmart.llm.katz import fit_katz
from starmart.llm.line_dedup import drop_shared_lines
from starmart.llm.ngram_corpus import NgramCorpus
from starmart.llm.quality import drop_low_quality
from starmart.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    WORD_TOKENIZER,
    train_quality_model,
)
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.token_store import write_tokens
from starmart.sources.tables import read_table


def without_low_quality(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the documents that pass the quality classifier."""
    docs = read_table(spark, data_dir, "documents")
    drop_low_quality(docs, train_quality_model(spark, docs, data_dir)).write.parquet(
        output
    )


def without_copies(spark: SparkSession, data_dir: str, output: str) -> None:
    """Deduplicate documents ignoring whitespace and write the longest of each group."""
    docs = read_table(spark, data_dir, "documents")
    drop_exact_duplicates(docs, without_white_space, length).write.parquet(output)


def without_shared_lines(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write all documents, keeping each shared line only in the first document that contains it."""
    update_char_counts(
        drop_shared_lines(read_table(spark, data_dir, "documents"))
    ).write.parquet(output)


def without_near_copies(spark: SparkSession, data_dir: str, output: str) -> None:
    """Drop near-duplicates and write one document per SimHash group."""
    drop_near_duplicates(read_table(spark, data_dir, "documents")).write.parquet(output)


def without_leaks(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the documents that contain no benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    drop_contaminated(docs, benchmark).write.parquet(output)


def word_ids(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each document's token ids from the end-of-word BPE tokenizer."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = BpeCodec(docs, resolve_tokenizer_path(WORD_TOKENIZER)).encode(docs)
    encoded_df.select("doc_id", "ids").write.parquet(output)


def token_store(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write all byte-level token ids in `doc_id` order for `read_tokens` and `read_token_range`."""
    docs = read_table(spark, data_dir, "documents")
    write_tokens(docs, output, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)


def language_model(spark: SparkSession, data_dir: str, output: str) -> None:
    """Fit a Katz backoff model on all documents and save it for `load_katz`."""
    fit_katz(NgramCorpus(read_table(spark, data_dir, "documents")), output)
