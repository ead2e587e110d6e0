import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from logwharf.llm.queries import PIECES_FILE, get_tokenizer_path
from logwharf.llm.token_counts import TokenCounter, UnigramVocabulary, with_token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
)


def reference_token_counts(vocabulary, texts):
    """Return token counts from the Hugging Face Unigram model with the same vocabulary."""
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback),
    ]
    min_score = min(vocabulary.scores.values())
    model = Unigram(
        [*((piece, min_score) for piece in special_tokens), *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )
    normalize = (
        SentencePieceProcessor(model_proto=vocabulary.normalizer).normalize
        if vocabulary.normalizer
        else str
    )
    return [len(model.tokenize(normalize(text or ""))) for text in texts]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aab▁é中", max_size=30), max_size=5),
)
def test_counts_match_reference_with_tied_scores(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert list(map(TokenCounter(vocabulary).count, texts)) == reference_token_counts(
        vocabulary, texts
    )
    assert TokenCounter(vocabulary).counts(texts).tolist() == reference_token_counts(
        vocabulary, texts
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("aabé中", min_size=5, max_size=30),
)
def test_long_word_counts_match_reference_with_tied_scores(scores, substring):
    vocabulary = UnigramVocabulary(scores)
    assert TokenCounter(vocabulary).counts(
        [substring * 100]
    ).tolist() == reference_token_counts(vocabulary, [substring * 100])


def test_tokens_do_not_cross_text_boundaries():
    counter = TokenCounter(UnigramVocabulary({"a": -2.0, "b": -2.0, "ab": -1.0}))
    assert counter.counts(["ba", "", "b", "ab", "ba"]).tolist() == [2, 0, 1, 1, 2]


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    vocabulary = UnigramVocabulary(
        {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    )
    assert (
        [TokenCounter(vocabulary).count("abcd")]
        == reference_token_counts(vocabulary, ["abcd"])
        == [3]
    )


def test_with_token_counts_handles_edge_cases_and_long_texts(spark):
    vocabulary = UnigramVocabulary.load(get_tokenizer_path(PIECES_FILE))
    texts = [
        *EDGE_CASE_TEXTS,
        (None, "x"),
        (5, "x"),
        generate_text(1, 60_000, "bb"),
        generate_text(2, 500, "cc"),
        "ab𒀀" * 30_000,
        " " * 99,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_tokens")
    rows = collect_and_check_passthrough(with_token_counts(docs, vocabulary))
    assert [row.n_tokens for row in rows] == reference_token_counts(
        vocabulary, [row.text for row in rows]
    )
    assert [row.n_tokens for row in rows[:2]] == [0, 0] and len(rows) == len(texts)
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []


def test_rejects_empty_vocabulary():
    with pytest.raises(ValueError):
        TokenCounter(UnigramVocabulary({}))
