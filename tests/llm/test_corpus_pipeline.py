from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.corpus import resolve_tokenizer_path
from starmart.llm.queries import WORD_TOKENIZER
from starmart.sources.tables import read_table
from tests.llm.conftest import write_corpus
from tests.llm.support import generate_text, read_sample_rows
from tests.support import rows


def test_each_stage_applies_its_filter_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = generate_text(900, 40)
    long_text = generate_text(901, 3000)
    footer = "All rights reserved by nobody."
    clean = {i: generate_text(i, 60 + i) for i in range(40)} | {
        40: long_text,
        41: f"{generate_text(41, 80)}\n{footer}",
    }
    # Synthetic spam documents.
    spam = {i: "WIN $$$ NOW!!! " * (i - 40) for i in range(50, 70)}
    dirty = {
        70: f"{generate_text(70, 80)}\n{footer}",
        71: f"{long_text} more",
        72: f"{generate_text(72, 50)} {benchmark_item}",
    }
    labels = [(i, int(i in clean)) for i in clean | spam]
    corpus_dir = write_corpus(
        tmp_path, list((clean | spam | dirty).items()), labels, [(1, benchmark_item)]
    )

    footer_removed = {70: generate_text(70, 80)}
    expected_by_stage = [
        clean | dirty,
        clean | dirty | footer_removed,
        clean | footer_removed | {72: dirty[72]},
        clean | footer_removed,
    ]
    docs_df = input_df = read_table(spark, corpus_dir, "documents")
    for (name, stage), expected_texts in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        assert dict(rows(docs_df, "doc_id", "text")) == expected_texts
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    expected_ids = {
        doc_id: tokenizer.encode(text).ids
        for doc_id, text in expected_by_stage[-1].items()
    }
    assert (
        dict(rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids"))
        == expected_ids
    )


def test_detects_benchmark_leak_after_line_dedup(spark, tmp_path):
    # Synthetic benchmark item.
    first_line = "if a cat sat on a mat all day, who fed the dog?"
    shared_line = generate_text(1, 8)
    benchmark_item = f"{first_line}\n{shared_line}\nsay why in a few words"
    clean_text = f"{generate_text(2, 30)}\n{shared_line}"
    corpus_dir = write_corpus(
        tmp_path, [(1, clean_text), (2, benchmark_item)], [], [(1, benchmark_item)]
    )
    input_df = read_table(spark, corpus_dir, "documents")
    deduped_df = corpus_pipeline.remove_shared_lines(spark, input_df, corpus_dir)
    assert rows(deduped_df, "doc_id", "text") == [
        (1, clean_text),
        (2, benchmark_item.replace(f"{shared_line}\n", "")),
    ]
    assert rows(
        corpus_pipeline.remove_benchmark_leaks(spark, deduped_df, corpus_dir), "doc_id"
    ) == [(1,)]


def test_pipeline_runs_end_to_end(spark, corpus_dir):
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    input_ids = [doc_id for doc_id, _ in read_sample_rows(corpus_dir)]
    output_rows = rows(result_df, "doc_id")
    assert {doc_id for (doc_id,) in output_rows} <= set(input_ids) and len(
        output_rows
    ) >= len(input_ids) // 4
