import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from playlake.frames import create_small_df
from playlake.llm import hamming, queries, simhash
from playlake.llm.components import connected_components
from playlake.llm.tables import read_documents
from tests.helpers import assert_same_rows, records, to_tuples
from tests.llm import corpus


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(rows):
    codes = [reference_simhash(row["text"]) for row in rows]
    clusters = corpus.brute_force_components(
        len(rows), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4
    )
    return [
        (
            row["doc_id"],
            f"{code:016x}",
            corpus.min_non_null(rows[member]["doc_id"] for member in cluster),
        )
        for row, code, cluster in zip(rows, codes, clusters, strict=True)
    ]


def make_fingerprints_df(spark, codes):
    signed_codes = np.array(codes, dtype=np.uint64).view(np.int64).tolist()
    return (
        create_small_df(spark, [(code,) for code in signed_codes], {"code": "bigint"}),
        signed_codes,
    )


def make_near_duplicates(count):
    original = corpus.generate_words(1500, "original")
    return [" ".join([*original[:i], "EDIT", *original[i + 1 :]]) for i in range(count)]


def test_sample_and_edge_case_documents_match_brute_force(spark, tiny_dir, tmp_path):
    rows = (
        corpus.read_table_rows(tiny_dir)
        + corpus.make_edge_case_documents()
        + corpus.make_numbered_documents(make_near_duplicates(9), 500)
    )
    result = queries.simhash_duplicates(spark, corpus.write_corpus(tmp_path, rows))
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(to_tuples(result), brute_force_clusters(rows))


@pytest.mark.parametrize(("max_distance", "group_rows"), [(4, 400), (1, 100_000)])
def test_hamming_search_is_exact_at_max_distance_with_skewed_buckets(
    spark, crowd, max_distance, group_rows
):
    crowd(group_rows)
    rng, codes = random.Random(2), set()
    for i in range(300):
        # Two thirds of the codes share 40 bits, which skews the bucket sizes.
        code = rng.getrandbits(24 if i % 3 else 64)
        flipped_bits = rng.sample(range(64), max_distance + i % 2)
        codes |= {code, code ^ sum(1 << bit for bit in flipped_bits)}
    codes = list(codes)
    fingerprints_df, signed_codes = make_fingerprints_df(spark, codes)
    clusters = corpus.brute_force_components(
        len(codes), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= max_distance
    )
    expected = [
        (code, min(signed_codes[member] for member in cluster))
        for code, cluster in zip(signed_codes, clusters, strict=True)
        if len(cluster) > 1
    ]
    result = connected_components(
        hamming.find_hamming_edges(fingerprints_df, max_distance)
    )
    assert_same_rows(to_tuples(result), expected)


def test_search_plan_groups_correlated_bits_and_skips_their_partition(spark):
    rng = random.Random(3)
    correlated_bits = range(0, 64, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    codes = [rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(20_000)]
    plan = hamming.plan_search(make_fingerprints_df(spark, codes)[0], 4)
    assert sorted(plan.partitions[0]) == list(correlated_bits)
    assert sorted(bit for bits in plan.partitions for bit in bits) == list(range(64))
    thresholds = plan.thresholds(np.array(codes, dtype=np.uint64))
    assert (thresholds[:, 0] == -1).all() and ((thresholds + 1).sum(axis=1) == 5).all()


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(4).random((3, 50, 6))
    splits = [split for split in product(range(6), repeat=3) if sum(split) == 5]
    for i, allocation in enumerate(hamming.allocate_thresholds(costs)):
        assert tuple(allocation) == min(
            splits, key=lambda split: costs[range(3), i, split].sum()
        )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark, crowd):
    crowd(20)
    duplicates = corpus.make_numbered_documents(
        [corpus.generate_text(80, "copied")] * 50, 100
    )
    rows = (
        corpus.make_edge_case_documents()
        + duplicates
        + corpus.make_numbered_documents(make_near_duplicates(5))
    )
    docs = corpus.make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [row["doc_id"] for row in records(deduplicated_df)]
    expected = [None, -9007, 0, 100, 9000, 9003, 9004, 9005, 9006, 9006, 9008]
    assert sorted(ids, key=repr) == sorted(expected, key=repr)


def test_deduplication_shuffles_text_once(spark, tiny_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    simhash.drop_near_duplicates(read_documents(spark, tiny_dir)).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("row#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(corpus.make_documents_df(spark, [])).isEmpty()
