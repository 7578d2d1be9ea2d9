import struct
from hashlib import sha256
from json import loads

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.errors import ConfigurationError
from starmart.llm import queries
from starmart.llm.bpe import BpeCodec, encode_texts
from starmart.llm.corpus import resolve_tokenizer_path
from starmart.llm.transducer import Transducer, compile_transducer
from starmart.llm.word_bpe import WordBpe
from tests.llm.support import make_docs_df, generate_text, read_sample_rows
from tests.support import frame, sort_rows, rows

TEXT_FRAGMENTS = [
    *" \n\xa0\x85\x1f　aabe'sT1²Σİß́!<|>😀",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "a" * 70,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_TOKENIZER)))


@pytest.fixture(scope="module")
def compiled(tmp_path_factory):
    def build_transducer(lexicon: dict) -> Transducer:
        path = tmp_path_factory.mktemp("lexicon") / "words.fst"
        path.write_bytes(compile_transducer(lexicon))
        return Transducer(str(path))

    return build_transducer


@pytest.fixture(scope="module")
def encode(tokenizer, compiled):
    word_bpe = WordBpe(loads(tokenizer.to_str()))
    words = ["a", "the", "thing", "aab", "é", *word_bpe.specials]
    lexicon = compiled({word.encode(): tokenizer.encode(word).ids for word in words})
    return lambda texts: encode_texts(pa.array(texts), word_bpe, lexicon).to_pylist()


def compute_digests(
    tokenizer: Tokenizer, doc_id: int | None, text: str | None
) -> tuple:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    payloads = struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids, False).encode()
    return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    expected = sort_rows(
        compute_digests(tokenizer, *row) for row in read_sample_rows(corpus_dir)
    )
    assert rows(queries.bpe_round_trip(spark, corpus_dir)) == expected


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_tokenizer_on_arbitrary_text(tokenizer, encode, texts):
    assert encode(texts) == [tokenizer.encode(text).ids for text in texts]


def test_encoding_matches_tokenizer_on_unicode_and_long_words(tokenizer, encode):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x20000, 7),
    ]
    texts = [f"a{chr(code)}b {chr(code)}" for code in code_points]
    texts += [
        "".join(filter(str.isalpha, generate_text(seed, 15 * seed**3)))
        for seed in range(1, 6)
    ]
    assert encode(texts) == [encoding.ids for encoding in tokenizer.encode_batch(texts)]


@settings(deadline=None)
@given(
    lexicon=st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=3)
    ),
    others=st.lists(st.text("abé", max_size=6)),
)
def test_transducer_lookup_matches_lexicon(compiled, lexicon, others):
    words = [*others, *lexicon]
    transducer = compiled({word.encode(): ids for word, ids in lexicon.items()})
    in_lexicon, ids = transducer.look_up(
        pa.array([word.encode() for word in words], pa.binary())
    )
    assert in_lexicon.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_transducer_shares_common_suffixes(compiled):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ed": 4, b"ing": 5}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # Expected arcs: three initial letters, "alk", "ed", "ing" and one end-of-word marker.
    assert compiled(lexicon).n_arcs == 3 + 3 + 2 + 3 + 1


@pytest.mark.parametrize("lexicon_words", [0, 20])
def test_codec_handles_unseen_text_for_any_lexicon_size(
    spark, tokenizer, lexicon_words
):
    corpus_df = make_docs_df(spark, [(1, generate_text(1, 500))])
    text = f"<|startoftext|>{generate_text(2, 99)}"
    codec = BpeCodec(
        corpus_df, resolve_tokenizer_path(queries.WORD_TOKENIZER), lexicon_words
    )
    encoded_df = codec.encode(make_docs_df(spark, [(2, text)]))
    ids = tokenizer.encode(text).ids
    assert rows(encoded_df, "ids") == [(ids,)]
    assert rows(codec.decode(encoded_df)) == [
        (2, tokenizer.decode(ids, skip_special_tokens=False))
    ]
    malformed_rows = [{"doc_id": 1}, {"doc_id": 2, "ids": [0, None, -1, 10**6, 1]}]
    assert rows(
        codec.decode(frame(spark, malformed_rows, "doc_id long, ids array<int>"))
    ) == [
        (1, ""),
        (2, '! "'),
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ConfigurationError):
        BpeCodec(
            make_docs_df(spark, []), resolve_tokenizer_path(queries.BYTE_TOKENIZER)
        )
