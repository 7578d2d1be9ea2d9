import pytest
from tokenizers import Tokenizer

from starmart.llm import __main__ as command
from starmart.llm.corpus import resolve_tokenizer_path
from starmart.llm.katz import load_katz
from starmart.llm.queries import BYTE_TOKENIZER, END_ID, WORD_TOKENIZER
from starmart.llm.token_store import read_tokens
from tests.llm.conftest import write_corpus
from tests.llm.support import generate_text, split_words
from tests.support import rows

TEXT = generate_text(1, 40)
ITEM = generate_text(2, 20)
TEXTS = {1: TEXT, 2: f"{TEXT} ", 3: ITEM, 4: None}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a job (on `TEXTS` by default) and returns its output directory."""
    monkeypatch.setattr(command, "get_session", lambda: spark)
    corpus_dir = write_corpus(tmp_path, list(TEXTS.items()), [(1, 1)], [(1, ITEM)])

    def run_job(job: str, data_dir: str = corpus_dir) -> str:
        command.main([job, data_dir, str(tmp_path / job)])
        return str(tmp_path / job)

    return run_job


def test_job_writes_output(spark, run, data_dir):
    output_df = spark.read.parquet(run("html_extraction", data_dir))
    assert output_df.count() == spark.read.parquet(f"{data_dir}/pages.parquet").count()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("without_low_quality", TEXTS),
        ("without_copies", {2: f"{TEXT} ", 3: ITEM, 4: None}),
        ("without_shared_lines", {1: TEXT, 2: "", 3: ITEM, 4: ""}),
        ("without_near_copies", {1: TEXT, 3: ITEM, 4: None}),
        ("without_leaks", {1: TEXT, 2: f"{TEXT} ", 4: None}),
    ],
)
def test_cleaning_jobs_preserve_schema(spark, run, tmp_path, job, expected):
    output_df = spark.read.parquet(run(job))
    assert (
        output_df.dtypes
        == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
    )
    assert rows(output_df, "doc_id", "text") == list(expected.items())


def test_token_ids_and_model_can_be_read_back(spark, run):
    def compute_expected_ids(tokenizer_name: str, *end_ids: int) -> list[tuple]:
        encode = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name))).encode
        return [(i, [*encode(text or "").ids, *end_ids]) for i, text in TEXTS.items()]

    assert rows(spark.read.parquet(run("word_ids"))) == compute_expected_ids(
        WORD_TOKENIZER
    )
    tokens_df = read_tokens(spark, run("token_store"))
    assert rows(tokens_df, "doc_id", "ids") == compute_expected_ids(
        BYTE_TOKENIZER, END_ID
    )
    model = load_katz(spark, run("language_model"))
    assert model.estimates.n_tokens == sum(
        len(split_words(text)) + 1 for text in TEXTS.values()
    )
