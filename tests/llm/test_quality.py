import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.attention import Bags, forward, compute_gradient, init_weights
from starmart.llm.passages import Lexicon, build_passage_bags
from starmart.llm.quality import drop_low_quality, fit_quality, score_quality
from tests.llm.conftest import write_corpus
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_sample_rows,
    read_table_rows,
)
from tests.support import frame, sort_rows, rows

# Synthetic spam text.
SPAM = "WIN $$$ NOW!!! " * 22


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_labels_df(spark, labels: list[tuple]):
    records = [{"doc_id": doc_id, "quality": label} for doc_id, label in labels]
    return frame(spark, records, "doc_id long, quality int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]))
    labels = np.array([1, 0, 1])
    weights = init_weights(5, rng)
    for param in weights:
        param *= 8

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - forward(weights, bags).score)).mean()

    for param, grad in zip(
        weights, compute_gradient(weights, bags, labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        initial_loss = compute_loss()
        param += step
        assert compute_loss() - initial_loss == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )
        param -= step


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    lexicon = Lexicon(np.array([zlib.crc32(b"line")]), np.array([3]))
    unbatched_features = [
        build_passage_bags(pa.array([text]), lexicon).features for text in texts
    ]
    assert np.array_equal(
        build_passage_bags(pa.array(texts), lexicon).features,
        np.vstack(unbatched_features),
    )


def test_query_scores_every_row(spark, corpus_dir):
    actual = rows(queries.quality_classifier(spark, corpus_dir))
    expected = sort_rows(
        (doc_id, held_out(doc_id)) for doc_id, _ in read_sample_rows(corpus_dir)
    )
    assert [row[:2] for row in actual] == expected
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in actual
    )


def test_held_out_recall_meets_thresholds(spark, data_root):
    labels = dict(read_table_rows(data_root / "sf0.1", "labels", "doc_id", "quality"))
    held_out_df = queries.quality_classifier(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    labeled_predictions = [
        (labels[i], predicted)
        for i, predicted in rows(held_out_df, "doc_id", "predicted")
        if i in labels
    ]
    for label, min_recall in ((1, 0.995), (0, 0.97)):
        assert (
            np.mean(
                [
                    y_pred == label
                    for y_true, y_pred in labeled_predictions
                    if y_true == label
                ]
            )
            >= min_recall
        )


def test_learns_label_determined_by_single_word(spark):
    def make_document(seed: int) -> str:
        words = generate_text(seed, 300).split()
        words[seed % 300] = ("casino", "garden", "Lottery,", "Harvest,")[seed % 4]
        return " ".join(words)

    docs_df = make_docs_df(spark, [(i, make_document(i)) for i in range(260)])
    model = fit_quality(
        docs_df, make_labels_df(spark, [(i, i % 2) for i in range(200)])
    )
    filtered_df = drop_low_quality(docs_df.filter("doc_id >= 200"), model)
    assert rows(filtered_df, "doc_id") == [(i,) for i in range(201, 260, 2)]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (i, SPAM + generate_text(i, 5) if i % 3 == 0 else generate_text(i, 40))
        for i in range(40)
    ]
    scores = []
    for flip_held_out in (False, True):
        labels = [
            (i, int((i % 3 > 0) != (flip_held_out and held_out(i)))) for i in range(40)
        ]
        corpus_dir = write_corpus(tmp_path / str(flip_held_out), docs, labels, [])
        scores.append(rows(queries.quality_classifier(spark, corpus_dir)))
    assert scores[0] == scores[1]


def test_attention_identifies_spam_passage_in_long_document(spark):
    def make_document(seed: int, spam_index: int | None) -> str:
        return " ".join(
            SPAM if n == spam_index else generate_text(20 * seed + n, 63)
            for n in range(12)
        )

    train_docs = [(i, make_document(i, None if i % 2 else i % 11)) for i in range(120)]
    model = fit_quality(
        make_docs_df(spark, train_docs),
        make_labels_df(spark, [(i, i % 2) for i in range(120)]),
    )
    docs_df = make_docs_df(
        spark,
        [(1, make_document(500, None)), (2, make_document(501, 11))],
        clashing=True,
    )
    (_, clean_score, _), (_, spam_score, attention) = rows(
        score_quality(docs_df, model)
    )
    assert clean_score > 0.9 and spam_score < 0.1
    assert np.argmax(attention) == 11 and sum(attention) == pytest.approx(1)
    assert rows(drop_low_quality(docs_df, model)) == rows(docs_df.filter("doc_id = 1"))


@pytest.mark.parametrize("bound", [{"max_documents": 1}, {"max_passages": 1}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = make_docs_df(spark, [(1, "plain words"), (2, "$$$")])
    model = fit_quality(docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), **bound)
    assert rows(score_quality(docs_df, model), "score") in ([(0,), (0,)], [(1,), (1,)])
