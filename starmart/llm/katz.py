"""An n-gram language model with Katz backoff, for corpus-scale training and scoring.

    P(w | h) = d(c) * c / total(h)        if the n-gram h w was seen c > 0 times
             = backoff(h) * P(w | h')     otherwise, where h' is h without its first word

d is the Good-Turing discount. A backoff weight redistributes exactly the discounted mass to the
words never seen after its context (Katz, "Estimation of probabilities from sparse data", 1987).
If no mass is discounted, the total is incremented by one so that no text has zero probability.

Leftover unigram mass is spread uniformly over out-of-vocabulary (OOV) words, assumed to number the
vocabulary size plus one. A single OOV class would make gibberish more probable than prose.

N-grams are identified by 64-bit hashes, and are never pruned, collected or broadcast.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from starmart import files
from starmart.errors import ConfigurationError
from starmart.llm.corpus import get_shuffle_partitions
from starmart.llm.ngram_corpus import (
    Chunk,
    NgramStats,
    NgramSpec,
    NgramCorpus,
    materialize,
)
from starmart.llm.packed_tables import (
    Columns,
    PackedTable,
    block_schema,
    sum_by_key,
    aggregate_blocks,
    to_blocks,
    count_value_frequencies,
)

ORDER = 2
# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_TOKENS_PER_SHARD = 1_000_000
_SHARDS_PER_TASK = 4
_COUNTS_LAYOUT = {"count": "int64"}
_CONTEXT_SUMS_LAYOUT = {"total": "int64", "freed": "float64", "covered": "float64"}
_CONTEXTS_LAYOUT = {"total": "int64", "backoff": "float64"}


class KatzParams(NamedTuple):
    """Model parameters that are stored outside the n-gram tables.

    `discounts[n - 1][c]` applies to n-grams seen c times, and the last entry to all higher counts.
    """

    n_tokens: int
    n_distinct: int
    unigram_total: int
    unknown: float
    discounts: list[list[float]]

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def probability(self, order: int, stats: NgramStats) -> np.ndarray:
        """Return the probability of each token in a chunk given the previous `order` - 1 tokens."""
        counts = stats[NgramSpec(order)]["count"]
        discounted = counts * self.discount(order, counts)
        if order == 1:
            return np.where(counts > 0, discounted / self.unigram_total, self.unknown)
        context = stats[NgramSpec(order - 1, before=True)]
        backoff = np.where(context["total"] > 0, context["backoff"], 1.0)
        backoff_probs = backoff * self.probability(order - 1, stats)
        return np.where(
            counts > 0, discounted / np.maximum(context["total"], 1), backoff_probs
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, with per-order tables of counts and of context totals and backoff weights."""

    estimates: KatzParams
    tables: dict[NgramSpec, PackedTable]


def fit_katz(corpus: NgramCorpus, model_dir: str, order: int = ORDER) -> KatzModel:
    """Fit a model on the training documents of `corpus` and save it to a new `model_dir`.

    Duplicate rows are counted every time. With no training documents, every token maps to a
    single OOV word with probability 1.
    """
    if order < 1:
        raise ConfigurationError("an n-gram model has an order of at least 1")
    n_shards = max(
        _SHARDS_PER_TASK * get_shuffle_partitions(corpus.chunks),
        corpus.count_tokens() // _TOKENS_PER_SHARD,
    )
    tables = {NgramSpec(1): _count_ngrams(corpus, NgramSpec(1), n_shards, model_dir)}
    params = _estimate_unigram_params(tables[NgramSpec(1)])
    for length in range(2, order + 1):
        tables[NgramSpec(length)] = _count_ngrams(
            corpus, NgramSpec(length), n_shards, model_dir
        )
        params.discounts.append(
            compute_good_turing_discounts(
                _compute_counts_of_counts(tables[NgramSpec(length)])[0]
            )
        )
        context_spec = NgramSpec(length - 1, before=True)
        tables[context_spec] = _compute_backoff_weights(
            corpus, context_spec, KatzModel(params, tables), n_shards, model_dir
        )
    metadata = {"n_shards": n_shards, "estimates": params._asdict()}
    files.create_text(corpus.spark, f"{model_dir}/model.json", json.dumps(metadata))
    return KatzModel(params, tables)


def load_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load the model that `fit_katz` saved to `model_dir`."""
    metadata = json.loads(files.read_text(spark, f"{model_dir}/model.json"))
    params = KatzParams(**metadata["estimates"])
    order = len(params.discounts)
    layouts = {NgramSpec(length): _COUNTS_LAYOUT for length in range(1, order + 1)}
    layouts |= {
        NgramSpec(length, before=True): _CONTEXTS_LAYOUT for length in range(1, order)
    }
    tables = {}
    for spec, layout in layouts.items():
        blocks_df = spark.read.parquet(files.literal(_table_path(model_dir, spec)))
        tables[spec] = PackedTable(blocks_df, metadata["n_shards"], layout)
    return KatzModel(params, tables)


def score_katz(corpus: NgramCorpus, model: KatzModel) -> DataFrame:
    """Return `doc_id`, `training`, `n_tokens`, `n_known` and two scores for each row of any corpus.

    `score` is the log10 probability of the text under the model. `base_score` is the same under an
    add-one smoothed unigram baseline, which ignores word order. Null, empty or blank text has only
    the end-of-document token. Texts are never truncated, and duplicate rows get the same scores.
    Other columns are ignored, and empty input returns no rows.
    """
    params = model.estimates

    def score_chunk(chunk: Chunk, stats: NgramStats) -> pa.RecordBatch:
        counts = stats[NgramSpec(1)]["count"]
        per_token = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10(
                (counts + 1) / (params.n_tokens + params.n_distinct + 1)
            ),
            "score": np.log10(params.probability(len(params.discounts), stats)),
        }
        sums = {
            name: np.add.reduceat(column, chunk.starts)
            for name, column in per_token.items()
        }
        metadata = {
            "doc_id": chunk.doc_ids,
            "training": chunk.training,
            "n_tokens": chunk.lengths,
        }
        return pa.record_batch(metadata | sums)

    columns = (
        "training boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return corpus.map_with(
        model.tables, score_chunk, f"doc_id {corpus.id_type}, {columns}"
    )


def compute_good_turing_discounts(counts_of_counts: list[int]) -> list[float]:
    """Compute the Katz discount for each count from the number of n-grams with each count.

    A discount defaults to 1 if the counts of counts are too irregular to give a factor in (0, 1).
    """
    n = counts_of_counts
    cutoff = MAX_DISCOUNTED_COUNT + 1
    discounts = [1.0] * (cutoff + 1)
    if cutoff * n[cutoff] < n[1]:
        correction = cutoff * n[cutoff] / n[1]
        for count in range(1, cutoff):
            ratio = (count + 1) * n[count + 1] / (count * n[count]) if n[count] else 1
            if correction < ratio < 1:
                discounts[count] = (ratio - correction) / (1 - correction)
    return discounts


def _count_ngrams(
    corpus: NgramCorpus, spec: NgramSpec, n_shards: int, model_dir: str
) -> PackedTable:
    def count_chunk(chunk: Chunk) -> pa.RecordBatch:
        keys, counts = np.unique(chunk.keys(spec)[chunk.learned], return_counts=True)
        return to_blocks(keys, {"count": counts}, n_shards)

    blocks_df = aggregate_blocks(
        corpus.map(count_chunk, block_schema(_COUNTS_LAYOUT)), n_shards, _COUNTS_LAYOUT
    )
    return PackedTable(
        materialize(blocks_df, _table_path(model_dir, spec)), n_shards, _COUNTS_LAYOUT
    )


def _compute_counts_of_counts(table: PackedTable) -> tuple[list[int], int]:
    """Return a histogram of n-gram counts, ending in an overflow bucket, and the total count."""
    overflow_bucket = MAX_DISCOUNTED_COUNT + 2
    buckets = count_value_frequencies(table, "count").groupBy(
        least("value", lit(overflow_bucket))
    )
    rows = buckets.agg(F.sum("n_keys"), expr("sum(value * n_keys)")).collect()
    counts_of_counts = {count: n_keys for count, n_keys, _ in rows}
    return [
        counts_of_counts.get(count, 0) for count in range(overflow_bucket + 1)
    ], sum(row[2] for row in rows)


def _estimate_unigram_params(table: PackedTable) -> KatzParams:
    counts_of_counts, n_tokens = _compute_counts_of_counts(table)
    discounts = compute_good_turing_discounts(counts_of_counts)
    leftover_mass = sum(
        count * counts_of_counts[count] * (1 - discount)
        for count, discount in enumerate(discounts)
    )
    total = n_tokens + (leftover_mass == 0)
    n_distinct = sum(counts_of_counts)
    oov_prob = (leftover_mass or 1) / total / (n_distinct + 1)
    return KatzParams(n_tokens, n_distinct, total, oov_prob, [discounts])


def _compute_backoff_weights(
    corpus: NgramCorpus,
    context_spec: NgramSpec,
    partial_model: KatzModel,
    n_shards: int,
    model_dir: str,
) -> PackedTable:
    """Compute the total count and backoff weight of every context of a given length."""
    params = partial_model.estimates
    order = context_spec.length + 1

    def sum_by_context(chunk: Chunk, stats: NgramStats) -> pa.RecordBatch:
        counts = stats[NgramSpec(order)]["count"][chunk.learned]
        # Weight each of an n-gram's c occurrences by 1 / c, so it adds to "covered" exactly once.
        contributions = {
            "total": np.ones_like(counts),
            "freed": 1 - params.discount(order, counts),
            "covered": params.probability(order - 1, stats)[chunk.learned] / counts,
        }
        return to_blocks(
            *sum_by_key(chunk.keys(context_spec)[chunk.learned], contributions),
            n_shards,
        )

    def compute_weights(sums: Columns) -> Columns:
        pseudocount = sums["freed"] == 0
        total = sums["total"] + pseudocount
        return {
            "total": total,
            "backoff": (sums["freed"] + pseudocount) / total / (1 - sums["covered"]),
        }

    partial_sums_df = corpus.map_with(
        partial_model.tables, sum_by_context, block_schema(_CONTEXT_SUMS_LAYOUT)
    )
    blocks_df = aggregate_blocks(
        partial_sums_df,
        n_shards,
        _CONTEXT_SUMS_LAYOUT,
        compute_weights,
        _CONTEXTS_LAYOUT,
    )
    return PackedTable(
        materialize(blocks_df, _table_path(model_dir, context_spec)),
        n_shards,
        _CONTEXTS_LAYOUT,
    )


def _table_path(model_dir: str, spec: NgramSpec) -> str:
    return f"{model_dir}/{'contexts' if spec.before else 'counts'}-{spec.length}"
