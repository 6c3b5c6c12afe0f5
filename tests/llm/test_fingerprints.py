from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.frames import create_small_df
from playlake.llm import fingerprints
from playlake.llm.batches import mix64
from tests.helpers import to_tuples
from tests.llm import corpus


def generalised_jaccard(left, right):
    return sum((left & right).values()) / sum((left | right).values())


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1], [1, 1, 1]),
        ([1], [4]),
        ([9, 1], [1, 9]),
        ([0.3, 2.5, 700], [0.2, 90, 650]),
        ([2, 3], [2, 3, 5, 1]),
    ],
)
def test_minhash_collision_rate_matches_weighted_jaccard(left, right):
    terms = mix64(
        np.array([*range(len(left)), *range(len(right))], dtype=np.uint64)
        + np.uint64(99)
    )
    weights = np.array(left + right, dtype=float)
    sizes = np.array([len(left), len(right)])
    left_signature, right_signature = fingerprints.weighted_minhash(
        terms, weights, sizes, 6000
    )
    exact = generalised_jaccard(
        Counter(dict(enumerate(left))), Counter(dict(enumerate(right)))
    )
    assert (left_signature == right_signature).mean() == pytest.approx(exact, abs=0.02)


@pytest.mark.parametrize("term_words", [1, 5])
def test_estimated_similarity_matches_full_text_jaccard(spark, term_words):
    original = corpus.generate_words(2000, 1)
    replacement = corpus.generate_words(2000, 2, "de")
    variants = [original[:split] + replacement[split:] for split in range(0, 2001, 250)]
    pairs = [(" ".join(original), " ".join(variant)) for variant in variants]
    fingerprints_col = fingerprints.compute_fingerprints(
        "one", "other", samples=512, term_words=term_words
    )
    estimates = (
        create_small_df(spark, pairs, {"one": "string", "other": "string"})
        .select(fingerprints_col.alias("found"))
        .select(fingerprints.estimate_similarity(F.col("found")[0], F.col("found")[1]))
    )

    def count_ngrams(words):
        return Counter(
            zip(*(words[start:] for start in range(term_words)), strict=False)
        )

    exact = [
        generalised_jaccard(count_ngrams(original), count_ngrams(variant))
        for variant in variants
    ]
    assert [estimate for (estimate,) in to_tuples(estimates)] == pytest.approx(
        exact, abs=0.07
    )


def test_fingerprint_depends_only_on_text(spark):
    rows = corpus.make_edge_case_documents() + corpus.make_numbered_documents(
        corpus.generate_text(30, seed) for seed in range(300)
    )
    docs = corpus.make_documents_df(spark, rows)
    coalesced = to_tuples(fingerprints.fingerprint_documents(docs.coalesce(1)))
    repartitioned = to_tuples(fingerprints.fingerprint_documents(docs.repartition(7)))
    assert Counter(coalesced) == Counter(repartitioned) and len(coalesced) == len(rows)
    by_id = dict(coalesced)
    assert by_id[9000] == by_id[9001] == by_id[9002] == bytes(256)
    distinct_texts = {(row["text"] or "").strip() for row in rows}
    assert len({fingerprint for _, fingerprint in coalesced}) == len(distinct_texts)


def test_empty_input_returns_no_rows(spark):
    assert fingerprints.fingerprint_documents(
        corpus.make_documents_df(spark, [])
    ).isEmpty()
