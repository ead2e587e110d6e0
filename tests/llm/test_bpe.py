import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logwharf.frames import create_local_df
from logwharf.llm.bpe import ByteBpe, with_decoded_text, with_round_trip, with_token_ids
from logwharf.llm.bpe_merges import MergeRules
from logwharf.llm.byte_level import split_words, token_to_bytes
from logwharf.llm.queries import BPE_FILE, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
FRAGMENTS = [
    *"ab  ''stredvml\n\t1!.é中😀\u00a0\x1c",
    "<|endoftext|>",
    "<|end",
    "aaaa",
    " the",
    "'ll",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(get_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BPE_FILE))


def encode_with_reference(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@deterministic_settings
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == encode_with_reference(library, texts)
    assert tokenizer.decode(token_ids).to_pylist() == texts


def test_pre_tokenization_matches_reference_across_code_points(library):
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}\t"
        for code_point in [*range(0xD800), *range(0xE000, 0x20000)]
    )
    words, _ = split_words([text], np.array([False]))
    assert words.to_pylist() == [
        token_to_bytes(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int64())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def apply_merges_sequentially(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_proposed_tokens_are_compatible_iff_they_match_reference_encoding(seed):
    """Use synthetic vocabularies with many overlapping merges and unreachable tokens."""
    rng = random.Random(seed)
    vocab = {bytes([n]): n for n in range(256)}
    merges = []
    pieces = [b"a", b"b"]
    while len(merges) < 14:
        if b"".join(pair := tuple(rng.choices(pieces, k=2))) not in vocab:
            merges.append(pair)
            pieces.append(b"".join(pair))
            vocab[pieces[-1]] = len(vocab)
    words = [
        bytes(rng.choices(b"aab", k=length)) for length in [*range(1, 15)] * 15 + [300]
    ]
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array([len(word) for word in words])
    rules = MergeRules(vocab, merges)
    (proposed_tokens, proposed_word_ids), (tokens, word_ids) = rules.propose(
        data, lengths
    ), rules.encode(data, lengths)
    for word_id, word in enumerate(words):
        expected = [vocab[token] for token in apply_merges_sequentially(word, merges)]
        proposal = proposed_tokens[proposed_word_ids == word_id]
        assert tokens[word_ids == word_id].tolist() == expected
        assert rules.compatible(proposal[:-1], proposal[1:]).all() == (
            proposal.tolist() == expected
        )


def test_dataframe_round_trip_handles_edge_case_and_long_texts(
    spark, tokenizer, library
):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        (None, "x"),
        (5, "x"),
        generate_text(1, 150_000, "bb"),
        long_word,
        "a" * 30_001,
        " " * 5000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded_text"
    )
    rows = collect_and_check_passthrough(with_round_trip(docs_df, tokenizer))
    assert [row.token_ids for row in rows] == encode_with_reference(
        library, [row.text for row in rows]
    )
    assert [row.decoded_text for row in rows] == [
        row.text or "" for row in rows
    ] and len(rows) == len(texts)
    assert (
        with_decoded_text(with_token_ids(docs_df, tokenizer), tokenizer).collect()
        == rows
    )


def test_handles_null_ids_and_empty_input(spark, tokenizer):
    df = create_local_df(spark, [(None,), ([None, -1, 64],)], "token_ids array<int>")
    assert [row.decoded_text for row in with_decoded_text(df, tokenizer).collect()] == [
        "",
        "a",
    ]
    assert with_round_trip(documents(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load(get_tokenizer_path("word_bpe_49k.json"))
