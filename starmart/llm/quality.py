"""Document quality classifier using attention-based multiple-instance learning over passages.

Labels are document-level, so each document is a bag of `passages` for the network in `attention`.
The network is fitted on a bounded sample and then scores the corpus without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    length,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.arrays import (
    split_batches_by_bytes,
    slice_by_bytes,
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
    split_words,
)
from starmart.llm.attention import Bags, Weights, forward, train
from starmart.llm.corpus import select_texts, sanitize_text
from starmart.llm.passages import (
    N_FEATURES,
    WORD_GROUPS,
    Lexicon,
    build_passage_bags,
    hash_words,
)
from starmart.scratch import checkpoint

THRESHOLD = 0.7
LEXICON_WORDS = 4096

_SLICE_BYTES = 1 << 20
# G-test threshold: about one word in 100,000 exceeds it by chance.
_MIN_EVIDENCE = 20


class QualityModel(NamedTuple):
    """The lexicon of discriminative words and the network weights."""

    lexicon: Lexicon
    weights: Weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 100_000,
) -> QualityModel:
    """Fit a binary classifier on the texts of `docs`, joined to `labels` on `doc_id`.

    Whole documents are sampled by id hash, up to `max_documents` documents and `max_passages`
    passages in total. Null ids, labels other than 0 and 1, and ids with conflicting labels are
    ignored. For duplicate ids, the first text in sort order is used.
    If the sample is empty or has no label 0, every score is 1.
    """
    sampled_labels = _sample_labels(docs, labels, label_col, max_documents)
    grouped = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
    )
    sample = checkpoint(grouped.agg(F.min("text").alias("text")))
    lexicon = _select_discriminative_words(sample)
    encoded = checkpoint(
        sample.select("doc_id", "label", _pack_passage_features(lexicon).alias("bag"))
    )

    passage_bytes = N_FEATURES * np.dtype(np.float16).itemsize
    passage_counts = encoded.select(
        "doc_id", (length("bag") / passage_bytes).alias("size")
    )
    running_totals = passage_counts.filter(col("size") <= max_passages).select(
        "doc_id", F.sum("size").over(Window.orderBy(xxhash64("doc_id"))).alias("total")
    )
    selected_ids = broadcast(running_totals.filter(col("total") <= max_passages))
    table = (
        encoded.join(selected_ids, "doc_id", "left_semi").toArrow().sort_by("doc_id")
    )
    data, offsets = get_binary_buffers(table["bag"].combine_chunks())
    bags = Bags(data.view(np.float16).reshape(-1, N_FEATURES), offsets // passage_bytes)
    return QualityModel(lexicon, train(bags, table["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and per-passage `attention` weights.

    The score depends only on the text, which is never truncated, so duplicate rows score the same.
    A null, empty or blank text is treated as one empty passage.
    Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _predict_quality(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows that score at least `threshold`, keeping all columns."""
    return docs.filter(_predict_quality(model)["score"] >= threshold)


def _sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `doc_id` and `label` for up to `limit` valid labels with the lowest id hashes."""
    raw_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = raw_labels.filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = checkpoint(consistent_labels.join(docs, "doc_id", "left_semi"))
    # Downsample first; otherwise every task would send its lowest `limit` rows to a single task.
    id_hash = xxhash64("doc_id")
    fraction = (2 * limit + 50) / max(matched_labels.count(), 1)
    return (
        matched_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(limit)
    )


def _select_discriminative_words(sample: DataFrame) -> Lexicon:
    """Select the words most associated with the label by G-test, grouped by sign and strength."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            words, offsets = split_words(batch["text"])
            hashes, hash_indices = hash_words(words)
            occurrences = np.sort(
                hashes[hash_indices] << 31 | offsets_to_parent_indices(offsets)
            )
            word_hashes, text_ids = np.divmod(
                occurrences[find_run_offsets(occurrences)[:-1]], 1 << 31
            )
            run_offsets = find_run_offsets(word_hashes)
            n_positive = np.add.reduceat(
                batch["label"].to_numpy()[text_ids], run_offsets[:-1]
            )
            yield pa.record_batch(
                {
                    "word": word_hashes[run_offsets[:-1]],
                    "n": np.diff(run_offsets),
                    "ones": n_positive,
                }
            )

    def log_likelihood(n: Column, n_positive: Column) -> Column:
        """Return the Bernoulli log-likelihood of `n` labels at their observed positive rate."""
        return sum(
            when(k > 0, k * log(k / n)).otherwise(0)
            for k in (n_positive, n - n_positive)
        )

    total, total_positive = map(
        lit, sample.agg(count("*"), zeroifnull(F.sum("label"))).first()
    )
    n, n_positive = F.sum("n"), F.sum("ones")
    g_statistic = 2 * (
        log_likelihood(n, n_positive)
        + log_likelihood(total - n, total_positive - n_positive)
        - log_likelihood(total, total_positive)
    )
    counts = sample.mapInArrow(
        count_document_frequencies, "word long, n long, ones double"
    ).groupBy("word")
    word_stats = counts.agg(
        g_statistic.alias("g"),
        (n_positive * total > total_positive * n).alias("speaks_for"),
    )
    ranked_words = word_stats.filter(col("g") >= _MIN_EVIDENCE).orderBy(
        desc("g"), "word"
    )
    strength_sql = f"least(floor(log2(g / {_MIN_EVIDENCE})), {WORD_GROUPS // 2 - 1})"
    words = ranked_words.limit(LEXICON_WORDS).selectExpr(
        "word", f"2 * {strength_sql} + int(speaks_for)"
    )
    return Lexicon(*np.array(sorted(words.collect()), np.int64).reshape(-1, 2).T)


def _pack_passage_features(lexicon: Lexicon) -> Column:
    """Serialize the features of all passages in `text` to a binary column of float16 values."""

    @arrow_udf("binary")
    def encode_passages(texts: pa.Array) -> pa.Array:
        bags = (
            build_passage_bags(texts[chunk], lexicon)
            for chunk in slice_by_bytes(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            to_binary_array(bag.features.astype(np.float16), bag.offsets * N_FEATURES)
            for bag in bags
        )

    return encode_passages("text")


def _predict_quality(model: QualityModel) -> Column:
    @arrow_udf("score double, attention array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        predictions = []
        for chunk in slice_by_bytes(texts, _SLICE_BYTES):
            bags = build_passage_bags(texts[chunk], model.lexicon)
            output = forward(model.weights, bags)
            columns = [
                pa.array(output.score),
                to_list_array(output.attention, bags.offsets),
            ]
            predictions.append(
                pa.StructArray.from_arrays(columns, ["score", "attention"])
            )
        return pa.concat_arrays(predictions)

    return score_texts(sanitize_text())
