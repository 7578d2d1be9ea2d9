"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

One pass counts all words in the corpus. The most frequent are encoded once and compiled into a
finite-state transducer, which every executor memory-maps. Encoding then looks up each word and
applies BPE merges only on a miss. Token ids never depend on the contents of the lexicon.
"""

import json
import posixpath
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, log2

from starmart import files
from starmart.errors import ConfigurationError
from starmart.llm.arrays import (
    split_batches_by_bytes,
    to_binary_array,
    merge_by_mask,
    concat_lists,
    get_list_offsets,
)
from starmart.llm.corpus import select_texts
from starmart.llm.transducer import Transducer, compile_transducer
from starmart.llm.word_bpe import WordBpe, is_supported
from starmart.scratch import checkpoint, new_scratch_path

LEXICON_WORDS = 100_000
LEXICON_WORD_BYTES = 32

_SLICE_BYTES = 4 << 20
_LISTS_PER_BATCH = 1024
_BANDS_PER_DOUBLING = 16


class BpeCodec:
    """An end-of-word BPE tokenizer with a lexicon of up to `max_lexicon_words` frequent words.

    The lexicon is built from `docs`. Output matches the `tokenizers` library without added special
    tokens, truncation or padding. Only the lexicon, whose words are at most `LEXICON_WORD_BYTES`
    long, is collected to the driver.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizer_path: str | Path,
        max_lexicon_words: int = LEXICON_WORDS,
    ):
        definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        if not is_supported(definition):
            raise ConfigurationError(
                f"{tokenizer_path} is no byte-level BPE with word ends"
            )
        spark = docs.sparkSession
        bpe = WordBpe(definition)
        self._rules = bpe
        words = _get_frequent_words(docs, bpe, max_lexicon_words)
        lexicon = dict(
            zip(words.to_pylist(), bpe.merge(words).to_pylist(), strict=True)
        )
        lexicon |= {
            token.encode(): [token_id] for token, token_id in bpe.specials.items()
        }
        self.lexicon_file = files.qualify_path(
            spark, new_scratch_path(spark, "lexicon") + ".fst"
        )
        files.create_bytes(spark, self.lexicon_file, compile_transducer(lexicon))
        spark.sparkContext.addFile(self.lexicon_file)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids` and `id_bytes` (the ids as little-endian 32-bit integers) per row.

        Null, empty and blank texts produce no ids. Texts and words are never truncated, and
        duplicate rows are encoded identically. Other columns are ignored, and empty input returns
        no rows.
        """
        return self._encoded(docs, decoded=False)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning the `encode` columns plus `decoded`."""
        return self._encoded(docs, decoded=True)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids`, including special tokens, and return `doc_id` and `decoded`.

        Null and unknown ids are skipped, and a null list is treated as empty.
        """
        bpe = self._rules

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _LISTS_PER_BATCH):
                    doc_id, ids = batch.slice(start, _LISTS_PER_BATCH).columns
                    yield pa.record_batch({"doc_id": doc_id, "decoded": bpe.spell(ids)})

        ids_df = encoded_df.select("doc_id", "ids")
        return ids_df.mapInArrow(
            decode_batches, f"doc_id {ids_df.dtypes[0][1]}, decoded string"
        )

    def _encoded(self, docs: DataFrame, decoded: bool) -> DataFrame:
        bpe = self._rules
        file_name = posixpath.basename(self.lexicon_file)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Transducer(SparkFiles.get(file_name))
            for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
                ids = encode_texts(batch["text"], bpe, lexicon)
                id_bytes = to_binary_array(
                    ids.flatten().to_numpy().astype("<u4"), get_list_offsets(ids)
                )
                columns = {"doc_id": batch["doc_id"], "ids": ids, "id_bytes": id_bytes}
                if decoded:
                    columns["decoded"] = bpe.spell(ids)
                yield pa.record_batch(columns)

        texts_df = select_texts(docs)
        schema = f"doc_id {texts_df.dtypes[0][1]}, ids array<int>, id_bytes binary"
        return texts_df.mapInArrow(
            encode_batches, schema + ", decoded string" * decoded
        )


def encode_texts(texts: pa.Array, bpe: WordBpe, lexicon: Transducer) -> pa.ListArray:
    """Return the token ids of each text. Runs inside a Spark task."""
    words, word_indices, offsets = bpe.split(texts)
    in_lexicon, lexicon_ids = lexicon.look_up(words)
    ids = merge_by_mask(in_lexicon, lexicon_ids, bpe.merge(words.filter(~in_lexicon)))
    return concat_lists(ids.take(word_indices), offsets)


def _get_frequent_words(docs: DataFrame, bpe: WordBpe, limit: int) -> pa.Array:
    """Return the words in the top frequency bands that fit in `limit`, avoiding a global sort."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            words, indices, _ = bpe.split(batch["text"])
            yield pa.record_batch(
                {"word": words, "n": np.bincount(indices, minlength=len(words))}
            )

    counts_df = (
        select_texts(docs).select("text").mapInArrow(count_words, "word binary, n long")
    )
    short_words_df = counts_df.filter(length("word") <= LEXICON_WORD_BYTES)
    band = floor(_BANDS_PER_DOUBLING * log2(F.sum("n"))).alias("band")
    words_df = checkpoint(short_words_df.groupBy("word").agg(band))
    bands = sorted(words_df.groupBy("band").count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in bands)
    top_bands = [
        band for (band, _), total in zip(bands, totals, strict=True) if total <= limit
    ]
    frequent_words = words_df.filter(col("band").isin(top_bands)).toArrow()
    return frequent_words["word"].combine_chunks().cast(pa.binary())
