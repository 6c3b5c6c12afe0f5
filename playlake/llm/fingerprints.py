"""Document fingerprints using consistent weighted sampling (weighted MinHash).

A text is a bag of terms, each weighted by its count. Each sample draws a term and a quantized level
below its weight, using gamma variates that depend only on the term. The probability that two texts
draw the same sample equals their generalised Jaccard similarity: the sum of the minimum weights
over the sum of the maximum weights (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching", 2010). Fingerprinting requires no corpus statistics and no shuffle.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import mix64, shingles, make_batch_udf
from playlake.llm.tables import utf8

SAMPLES = 64

# Each sample is stored as a hash of this many bytes, giving a collision rate of one in four billion.
SAMPLE_BYTES = 4


def fingerprint_documents(
    docs: DataFrame, samples: int = SAMPLES, term_words: int = 1
) -> DataFrame:
    """Return each ``doc_id`` with the ``fingerprint`` of its ``text``; see ``compute_fingerprints``.

    Duplicate rows and rows with null ids are preserved. Other columns are ignored, and empty input
    gives empty output.
    """
    fingerprints = compute_fingerprints("text", samples=samples, term_words=term_words)
    return docs.select("doc_id", fingerprints[0].alias("fingerprint"))


def compute_fingerprints(
    *text_cols: str, samples: int = SAMPLES, term_words: int = 1
) -> Column:
    """Return an array column with one binary fingerprint per text column.

    A term is a shingle of ``term_words`` words with A-Z lower-cased. Identical texts always have
    identical fingerprints. Null texts and texts without words get all zeros, so they match each
    other exactly and no other text. Long texts are not truncated, and ties between terms are broken
    by hash.
    """
    fingerprint_batch = partial(
        _fingerprint_columns, samples=samples, term_words=term_words
    )
    return make_batch_udf(fingerprint_batch, "array<binary>")(*map(utf8, text_cols))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    offsets = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))
    matches = F.filter(
        offsets,
        lambda pos: F.substring(left, pos, SAMPLE_BYTES)
        == F.substring(right, pos, SAMPLE_BYTES),
    )
    return F.size(matches) * SAMPLE_BYTES / F.length(left)


def weighted_minhash(
    terms: np.ndarray, weights: np.ndarray, bag_sizes: np.ndarray, samples: int
) -> np.ndarray:
    """Compute one MinHash signature for each bag of hashed terms with positive weights.

    The bags are concatenated, with lengths given by ``bag_sizes``, and must not be empty. Most
    (term, weight) pairs repeat across bags, so the variates are drawn once per distinct pair.
    """
    _, first_indices, inverse = np.unique(
        mix64(terms) + weights.view(np.uint64), True, True
    )
    terms = terms[first_indices]
    log_weights = np.log(weights[first_indices])
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    term_indices = np.arange(len(terms))
    hashes = np.empty((len(bag_sizes), samples), dtype="<u4")
    for sample, seed in enumerate(mix64(np.arange(1, samples + 1, dtype=np.uint64))):
        bits = mix64(terms ^ seed)
        next_bits = mix64(bits)
        step = _gamma(bits)
        offset = (bits ^ next_bits).astype(np.uint32) * 2.0**-32
        level = np.floor(log_weights / step + offset)
        scores = np.log(_gamma(next_bits)) - step * (level - offset + 1)
        # Pack the term index into the low bits, so one reduction gives both the min and the argmin.
        packed = (scores * 2**22).astype(np.int64) << 32 | term_indices
        argmins = np.minimum.reduceat(packed.take(inverse), bag_starts) & 0xFFFFFFFF
        hashes[:, sample] = mix64(
            terms[argmins] + level[argmins].astype(np.int64).view(np.uint64)
        )
    return hashes


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Generate Gamma(2, 1) variates by summing two exponential variates of 32 random bits each."""
    uniforms = (bits.view(np.uint32) + 0.5) * 2.0**-32
    return -np.log(uniforms[::2] * uniforms[1::2])


def _fingerprint_columns(
    *columns: list[bytes], samples: int, term_words: int
) -> list[list[bytes]]:
    fingerprints = {
        text: bytes(samples * SAMPLE_BYTES) for column in columns for text in column
    }
    texts, terms, weights = [], [], []
    for text in fingerprints:
        words = text.lower().split()
        if bag := Counter(words if term_words == 1 else shingles(words, term_words)):
            texts.append(text)
            terms.append(
                np.fromiter(map(xxhash.xxh3_64_intdigest, bag), np.uint64, len(bag))
            )
            weights.append(np.fromiter(bag.values(), np.float64, len(bag)))
    if texts:
        bag_sizes = np.fromiter(map(len, terms), np.intp)
        hashes = weighted_minhash(
            np.concatenate(terms), np.concatenate(weights), bag_sizes, samples
        )
        fingerprints.update(zip(texts, map(np.ndarray.tobytes, hashes), strict=True))
    return [[fingerprints[text] for text in row] for row in zip(*columns, strict=True)]
