import struct
import zlib
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from starmart.llm import cached_encoder, queries
from starmart.llm.cached_encoder import CachedEncoder
from starmart.llm.corpus import resolve_tokenizer_path
from starmart.llm.token_store import read_token_range, read_tokens, write_tokens
from tests.llm.support import make_docs_df, null_last, generate_text, read_sample_rows
from tests.support import (
    LARGE_INPUT_SETTINGS,
    configured,
    sort_rows,
    get_executed_plan,
    rows,
)

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["᠎", "​"]
TEXT_FRAGMENTS = [
    *" " * 12,
    *"\n\n..,a#/-Я×",
    *SPACES,
    "a",
    "é",
    "ß",
    "—",
    "日",
    "😀",
    "1",
    "'s",
    "'",
    "<|endoftext|>",
]
DOCS = [(i, generate_text(i, 200)) for i in reversed(range(900))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachedEncoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    with configured(spark, LARGE_INPUT_SETTINGS):
        write_tokens(
            make_docs_df(spark, DOCS),
            str(store_dir),
            tokenizer_path,
            50256,
            32 << 10,
            8 << 10,
        )
    return store_dir


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    def sort_key(row: tuple) -> tuple:
        return null_last(row[0]), xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63

    expected, offset = [], 0
    for doc_id, text in sorted(read_sample_rows(corpus_dir), key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert rows(queries.token_output(spark, corpus_dir)) == sort_rows(expected)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)
)
def test_cached_encoder_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_cached_encoder_matches_each_tokenizer_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(cached_encoder, "_SLOTS", 50)
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    small_cache_encoder = CachedEncoder(reference_tokenizer.to_str())
    for _, text in DOCS[:5]:
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            reference_tokenizer.encode(text).ids
        ]


def test_cached_encoder_matches_tokenizer_on_unicode(tokenizer, encoder):
    texts = [
        f"a{chr(code)}b {chr(code)} x"
        for code in [*range(0x3100), *range(0x3100, 0xD800, 5)]
    ]
    expected = [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_parquet_files_are_sorted_encoded_and_indexed(store):
    files = [pq.ParquetFile(path) for path in sorted(store.glob("tokens/*.parquet"))]
    assert len(files) == 3
    assert [i for file in files for i in file.read()["doc_id"].to_pylist()] == list(
        range(900)
    )
    for file in files:
        assert file.num_row_groups > 1
        doc_id_meta, *_, ids_meta = map(file.metadata.row_group(0).column, range(5))
        assert (
            "DELTA_BINARY_PACKED" in doc_id_meta.encodings
            and "RLE_DICTIONARY" in ids_meta.encodings
        )
        assert doc_id_meta.has_column_index and ids_meta.has_offset_index


def test_metadata_query_pushes_down_filter_and_prunes_ids_column(
    spark, store, configure
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    plan = get_executed_plan(
        read_tokens(spark, str(store)).filter("doc_id = 7").select("start")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


def test_reads_arbitrary_token_ranges(spark, store, tokenizer):
    token_stream = list(
        chain(*([*tokenizer.encode(text).ids, 50256] for _, text in reversed(DOCS)))
    )
    for start, stop in (
        (0, 3),
        (700, 700),
        (1000, len(token_stream) - 900),
        (len(token_stream) - 2, 10**10),
    ):
        actual = rows(read_token_range(spark, str(store), start, stop))
        assert list(chain(*(ids for *_, ids in actual))) == token_stream[start:stop]
        offsets = accumulate((n_tokens for _, _, n_tokens, _ in actual), initial=start)
        assert [row[1] for row in actual] == list(offsets)[:-1]
