import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logwharf.frames import create_local_df
from logwharf.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    collect_and_check_passthrough,
    uses_python_workers,
    with_conflicting_columns,
)


def jaccard(*texts):
    left, right = (
        {tuple(text.split()[i : i + 5]) for i in range(max(len(text.split()) - 4, 1))}
        for text in texts
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, fingerprinter, pairs):
    fingerprints = [fingerprinter.fingerprint(F.col(name)) for name in ("one", "other")]
    rows = (
        create_local_df(spark, pairs, "one string, other string")
        .select(fingerprinter.likeness(*fingerprints))
        .collect()
    )
    return np.array([row[0] for row in rows])


def spark_hash(*values):
    """Reproduce Spark's signed ``xxhash64``, where each value's hash seeds the next. Python ints hash as 32-bit."""
    state = 42
    for value in values:
        state = xxh64_intdigest(
            np.int32(value).tobytes() if isinstance(value, int) else value, state
        )
    return state - (state >> 63 << 64)


def plain_fingerprint(text):
    """Compute the default fingerprint: one hex digit for each of 256 bins, from its minimum or densified hash."""
    words = (text or "").encode().split()
    min_hashes = {}
    for value in sorted(
        spark_hash(0, *words[i : i + 5]) for i in range(max(len(words) - 4, 1))
    ):
        min_hashes.setdefault((value >> 56) + 128, value)

    def densify(empty_bin):
        ranked_bins = sorted(
            min_hashes, key=lambda filled_bin: spark_hash(empty_bin, filled_bin) >> 8
        )
        source_bin = next(
            bin_id
            for bin_id in [
                *(spark_hash(empty_bin, -n) % 256 for n in range(1, 9)),
                *ranked_bins,
            ]
            if bin_id in min_hashes
        )
        return spark_hash(empty_bin, np.int64(min_hashes[source_bin]).tobytes())

    return "".join(
        f"{(min_hashes[bin_id] if bin_id in min_hashes else densify(bin_id)) % 16:x}"
        for bin_id in range(256)
    )


def test_binning_densification_and_packing_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(num_words, num_words)
            for num_words in (4, 5, 6, 30, 300, 3000)
        ),
    ]
    actual = (
        with_fingerprints(documents(spark, texts))
        .select(to_hex(F.col("fingerprint")))
        .collect()
    )
    assert [row[0] for row in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "fingerprinter",
    [Fingerprinter(), Fingerprinter(bins=1024, bits=1)],
    ids=["usual", "one bit"],
)
@pytest.mark.parametrize(
    "words", [14, 400], ids=["mostly empty bins", "mostly filled bins"]
)
def test_jaccard_similarity_estimate_is_unbiased(spark, fingerprinter, words):
    pairs = [
        (
            generate_text(seed, words),
            apply_random_edits(
                generate_text(seed, words), 1 + seed * words // 500, seed
            ),
        )
        for seed in range(60)
    ]
    errors = estimate_similarities(spark, fingerprinter, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.16


def test_low_bit_collisions_do_not_inflate_similarity_of_single_shingle_texts(spark):
    similarities = estimate_similarities(
        spark, Fingerprinter(), [(f"a {i}", f"b {i}") for i in range(100)]
    )
    assert 0 <= similarities.min() and similarities.max() < 0.08


def test_handles_edge_case_texts_and_conflicting_columns_without_python_workers(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        (None, "x"),
        (5, "x"),
        long_text,
        long_text.replace(" ", "\n "),
        long_text + " " + generate_text(2, 20_000),
    ]
    result_df = with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "fingerprint")
    )
    actual = [
        row.hex
        for row in collect_and_check_passthrough(
            result_df.withColumn("hex", to_hex(F.col("fingerprint")))
        )
    ]
    assert {len(fingerprint) for fingerprint in actual} == {
        256
    } and not uses_python_workers(result_df)
    assert [actual.index(fingerprint) for fingerprint in actual] == [
        0,
        0,
        0,
        0,
        0,
        5,
        6,
        7,
        8,
        5,
        5,
        11,
        11,
        13,
    ]
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_similarity_is_one_for_equal_fingerprints_and_null_for_null_input(spark):
    fingerprinter = Fingerprinter()
    fingerprint = fingerprinter.fingerprint(F.lit("text"))
    null_fingerprint = F.lit(None).cast("array<bigint>")
    similarity_df = spark.range(1).select(
        fingerprinter.likeness(fingerprint, fingerprint),
        fingerprinter.likeness(fingerprint, null_fingerprint),
    )
    assert tuple(similarity_df.first()) == (1.0, None)


@pytest.mark.parametrize("settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}])
def test_rejects_layouts_that_cannot_be_bit_packed(settings):
    with pytest.raises(ValueError):
        Fingerprinter(**settings)
