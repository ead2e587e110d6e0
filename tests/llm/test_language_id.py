from collections import Counter

import pytest

from logwharf.frames import create_local_df
from logwharf.llm.language_id import (
    filter_by_language_score,
    learn_profiles,
    with_language,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

LABELLED_COLUMNS = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 150, language), language)
    for language in SYLLABLES
    for seed in range(10)
]
SIZE = 200


def profile(texts, size):
    words = "".join(c.lower() if c.isalpha() else " " for c in " ".join(texts)).split()
    counts = Counter(
        f" {w} "[i : i + n]
        for w in words
        for n in (1, 2, 3)
        for i in range(len(w) + 3 - n)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def nearest(text, profiles):
    doc_profile = profile([text or ""], 300)
    penalty = max(map(len, profiles.values()))

    def compute_distance(lang_profile):
        return sum(
            (
                min(abs(lang_profile.index(g) - rank), penalty)
                if g in lang_profile
                else penalty
            )
            for rank, g in enumerate(doc_profile)
        )

    min_distance, language = min(
        (compute_distance(lang_profile), language)
        for language, lang_profile in profiles.items()
    )
    return (
        (language, pytest.approx(1 - min_distance / (penalty * len(doc_profile))))
        if doc_profile
        else ("und", 0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "aa"), ("12 !", "digits"), ("unlabelled words", None)]
    return learn_profiles(
        with_conflicting_columns(
            create_local_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_COLUMNS),
            "ngram",
        ),
        SIZE,
    )


def test_profiles_rank_ngrams_from_all_labelled_texts(profiles):
    assert profiles == {
        name: profile([text for text, lang in TRAINING_ROWS if lang == name], SIZE)
        for name in SYLLABLES
    }


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    mixed_language_text = (
        generate_text(1, 20_000, "aa") + " " + generate_text(2, 60_000, "cc")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        (None, "x"),
        (5, "x"),
        generate_text(3, 40, "bb").upper(),
        "qqq jjj",
        mixed_language_text,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "lang_pred", "score")
    rows = collect_and_check_passthrough(with_language(docs_df, profiles))
    assert [(row.lang_pred, row.score) for row in rows] == [
        nearest(row.text, profiles) for row in rows
    ]
    assert [row.lang_pred for row in rows[:5] + rows[-3:]] == [
        *["und"] * 5,
        "bb",
        "aa",
        "cc",
    ]


def test_classifies_short_held_out_texts_accurately(spark, profiles):
    held_out = [
        (generate_text(seed, 4, language), language)
        for language in SYLLABLES
        for seed in range(100, 600)
    ]
    predictions_df = with_language(
        create_local_df(spark, held_out, LABELLED_COLUMNS).coalesce(1), profiles
    )
    assert predictions_df.filter("lang_pred = lang").count() >= 0.99 * len(held_out)


def test_filter_drops_low_scoring_texts_and_fills_missing_labels(spark, profiles):
    rows = [
        (generate_text(1, 9, "bb"), None),
        (generate_text(2, 9), "given"),
        ("ελληνικά γράμματα", "aa"),
        ("1 2", "aa"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, LABELLED_COLUMNS))
    assert [
        row.lang
        for row in collect_and_check_passthrough(
            filter_by_language_score(docs_df, profiles)
        )
    ] == ["bb", "given"]
    assert filter_by_language_score(docs_df, {}).count() == 3


def test_handles_empty_input_and_empty_profiles(spark, profiles):
    assert learn_profiles(create_local_df(spark, [], LABELLED_COLUMNS)) == {}
    assert with_language(documents(spark, []), profiles).collect() == []
    assert tuple(with_language(documents(spark, ["word"]), {}).first()) == (
        0,
        "word",
        "und",
        0,
    )
