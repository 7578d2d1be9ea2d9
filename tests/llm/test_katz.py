import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from starmart.llm import queries
from starmart.llm.katz import (
    fit_katz,
    compute_good_turing_discounts,
    load_katz,
    score_katz,
)
from starmart.llm.ngram_corpus import NgramCorpus
from tests.llm.support import make_docs_df, read_sample_rows, split_words
from tests.support import sort_rows, rows

BEGIN, END, UNKNOWN = " begin", " end", " unknown"


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        count_of_counts = Counter(
            (len(h), c) for h, counts in self.followers.items() for c in counts.values()
        )
        self.discounts = [
            compute_good_turing_discounts([count_of_counts[n, c] for c in range(8)])
            for n in range(order)
        ]
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        ngrams = zip(*(tokens[i:] for i in range(self.order)), strict=False)
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def distribution(self, context: tuple) -> tuple[dict, float]:
        """Return the probabilities of words observed after a context, and its backoff weight."""
        counts = self.followers[context]
        discounted = {
            word: c * self.discounts[len(context)][min(c, 6)]
            for word, c in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        leftover_mass = 1 - sum(discounted.values()) / total
        return {word: c / total for word, c in discounted.items()}, leftover_mass / (
            1 - lower_order_mass
        )

    def probability(self, context: tuple, word: str) -> float:
        observed_probs, backoff = self.distribution(context)
        if word in observed_probs:
            return observed_probs[word]
        return backoff * (
            self.probability(context[1:], word)
            if context
            else 1 / (len(observed_probs) + 1)
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word strongly predicts the next."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(rng.randint(0, 40)):
        state = (7 * state + int(rng.paretovariate(1))) % 400
        words.append(f"w{state}")
    return " ".join(words)


def test_query_matches_reference_model(spark, corpus_dir):
    docs = read_sample_rows(corpus_dir)
    model = ReferenceKatz(
        [text for doc_id, text in docs if not held_out(doc_id)], order=2
    )
    unigram_counts, expected = model.followers[()], []
    n_train_tokens = unigram_counts.total()
    for doc_id, text in docs:
        token_counts = [unigram_counts[word] for _, word in model.events(text)]
        baseline_score = sum(
            math.log10((c + 1) / (n_train_tokens + len(unigram_counts) + 1))
            for c in token_counts
        )
        n_in_vocab = sum(c > 0 for c in token_counts)
        expected.append(
            (
                doc_id,
                held_out(doc_id),
                len(token_counts),
                n_in_vocab,
                n_train_tokens,
                baseline_score,
                model.score(text),
            )
        )
    for actual_row, expected_row in zip(
        rows(queries.lm_scoring(spark, corpus_dir)), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-8
        )


@pytest.mark.parametrize("order", [1, 3])
def test_saved_model_scores_new_documents(
    spark, tmp_path, as_if_large, configure, order
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs = [(i, generate_markov_text(i)) for i in range(300)]
    train_corpus = NgramCorpus(
        make_docs_df(spark, docs), col("doc_id") < 250, chunk_bytes=500
    )
    fit_katz(train_corpus, str(tmp_path), order)
    new_docs = [
        (i, generate_markov_text(i) + " unseen" * (i % 3)) for i in range(240, 320)
    ]
    scored_df = score_katz(
        NgramCorpus(make_docs_df(spark, new_docs)), load_katz(spark, str(tmp_path))
    )
    reference_model = ReferenceKatz([text for _, text in docs[:250]], order)
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(
        [reference_model.score(text) for _, text in new_docs], rel=1e-9
    )


def test_probabilities_sum_to_one_per_context():
    model = ReferenceKatz(
        [generate_markov_text(seed) for seed in range(200)] + ["a b c"] * 9, order=3
    )
    words = [*model.followers[()], *[UNKNOWN] * (len(model.followers[()]) + 1)]
    for context in [
        *list(model.followers)[:200],
        ("a", "b"),
        ("c", "a"),
        (UNKNOWN, UNKNOWN),
    ]:
        probabilities = [model.probability(context, word) for word in words]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(
            1, abs=1e-12
        )


def test_held_out_text_scores_above_baseline_and_reversed_text(spark, tmp_path):
    docs = [(i, generate_markov_text(i)) for i in range(1, 1100)]
    docs += [(-i, " ".join(reversed(text.split()))) for i, text in docs[999:]]
    corpus = NgramCorpus(make_docs_df(spark, docs), col("doc_id").between(1, 999))
    scored_df = score_katz(corpus, fit_katz(corpus, str(tmp_path))).filter(
        "NOT training"
    )
    totals_df = scored_df.groupBy(col("doc_id") > 0).sum("score", "base_score")
    (_, reversed_score, _), (_, forward_score, baseline_score) = rows(totals_df)
    assert reversed_score < baseline_score < forward_score


def test_out_of_vocabulary_text_scores_below_reversed_text():
    model = ReferenceKatz([generate_markov_text(seed) for seed in range(200)], order=2)
    text = generate_markov_text(5)
    assert model.score(text.replace("w", "x")) < model.score(
        " ".join(reversed(text.split()))
    )


def test_good_turing_discounts_match_hand_computed_values():
    discounts = compute_good_turing_discounts([0, 120, 40, 20, 16, 0, 2, 50])
    assert discounts == pytest.approx(
        [1, (2 / 3 - 0.1) / 0.9, (3 / 4 - 0.1) / 0.9, 1, 1, 1, 1]
    )
    assert compute_good_turing_discounts([0] * 8) == [1] * 7
