import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.llm import packing, queries
from tests.helpers import assert_same_rows, records, to_tuples
from tests.llm import corpus

COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


def assert_contiguous(spans):
    """Assert that the (start, length) spans are contiguous from 0 and return the end offset."""
    offset = 0
    for start, length in sorted(spans):
        assert start == offset
        offset += length
    return offset


def assert_valid_packing(chunks, sizes, costs):
    by_row = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in chunks:
        by_row[chunk["doc_id"], chunk["copy"]].append(
            (chunk["token_start"], chunk["n_tokens"])
        )
        sequence_key = chunk["sequence_id"], chunk["capacity"]
        by_sequence[sequence_key].append((chunk["position"], chunk["n_tokens"]))
    packed = Counter(
        (doc_id, assert_contiguous(spans)) for (doc_id, _), spans in by_row.items()
    )
    assert packed == Counter(row for row in sizes if row[1])
    assert len(by_sequence) == len({sequence_id for sequence_id, _ in by_sequence})
    for (_, capacity), spans in by_sequence.items():
        assert capacity == min(
            length for length in costs if length >= assert_contiguous(spans)
        )
    return sum(size for _, size in sizes) / sum(capacity for _, capacity in by_sequence)


def test_best_fit_picks_tightest_sequence_and_shrinks_capacities():
    packed = packing.pack_best_fit([12, 7, 6, 3, 3, 2], COSTS)
    assert packed.sequences == [0, 1, 2, 1, 0, 2]
    assert packed.positions == [0, 0, 0, 7, 12, 6]
    assert packed.capacities == [16, 10, 10]
    assert packing.pack_best_fit([9, 8, 3], COSTS, shortest=16).capacities == [16, 10]


def test_chooses_costlier_length_when_it_reduces_padding():
    assert packing.find_min_cost_packing([5] * 6, COSTS).capacities == [10, 10, 10]
    assert packing.find_min_cost_packing([8] * 6, COSTS).capacities == [16, 16, 16]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_variable_length_packing_never_costs_more_than_max_length_best_fit(sizes):
    sizes = sorted(sizes, reverse=True)
    free_spaces = []
    for size in sizes:
        space = min((space for space in free_spaces if space >= size), default=16)
        free_spaces.append(space - size)
        if space < 16:
            free_spaces.remove(space)
    assert len(packing.pack_best_fit(sizes, {16: 1}).capacities) == len(free_spaces)
    packed = packing.find_min_cost_packing(sizes, COSTS)
    assert sum(map(COSTS.get, packed.capacities)) <= len(free_spaces) * COSTS[16]


def test_packs_entire_sample_with_minimal_padding(spark, medium_dir):
    sizes = [
        (row["doc_id"], len(row["text"].split()))
        for row in corpus.read_table_rows(medium_dir)
    ]
    chunks = records(queries.packed_sequences(spark, medium_dir))
    assert assert_valid_packing(chunks, sizes, packing.COSTS) > 0.995
    assert len({chunk["capacity"] for chunk in chunks}) >= 3


def test_packs_edge_cases_and_many_duplicates_in_bounded_groups(spark):
    rows = [row for row in corpus.make_edge_case_documents() if row["doc_id"] != 9006]
    rows += [corpus.make_document(1, "a b c")] * 3000
    sizes = [(row["doc_id"], len((row["text"] or "").encode().split())) for row in rows]
    chunks = records(
        packing.pack_documents(
            corpus.make_documents_df(spark, rows), COSTS, group_pieces=200
        )
    )
    assert_valid_packing(chunks, sizes, COSTS)
    assert max(Counter(chunk["sequence_id"] >> 32 for chunk in chunks).values()) < 300


def test_packing_with_explicit_sizes_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    sizes = [None, -3, *(rng.randint(1, 20) for _ in range(300))]
    rows = [
        corpus.make_document(i // 2, "") | {"n_chars": size}
        for i, size in enumerate(sizes)
    ]
    baseline, repartitioned = (
        to_tuples(
            packing.pack_documents(docs, COSTS, F.col("n_chars"), group_pieces=50)
        )
        for docs in (
            corpus.make_documents_df(spark, rows),
            corpus.make_documents_df(spark, rows).repartition(5),
        )
    )
    assert_same_rows(baseline, repartitioned)
    assert sum(chunk[3] for chunk in baseline) == sum(sizes[2:])


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(corpus.make_documents_df(spark, [])).isEmpty()


def test_training_sequences_preserve_tokens_of_every_row(spark):
    rows = [(i, list(range(i, 4 * i + 1))) for i in range(1, 30)]
    rows += [
        (7, [5, 6, 7]),
        (7, [7, 6, 5]),
        (None, [9]),
        (None, [9]),
        (31, []),
        (32, None),
    ]
    rows += [(33, [1, None, 2]), *[(34, [3, 4])] * 40]
    docs = spark.createDataFrame(rows, "doc_id long, ids array<int>").selectExpr(
        "*", "'other' AS tokens", "0 AS size", "0 AS name", "0 AS piece"
    )
    actual = []
    for sequence in packing.build_training_sequences(
        docs, "ids", 0, {8: 10, 32: 34}, 16
    ).collect():
        assert len(sequence.tokens) == sequence.capacity
        end = 0
        for chunk in sequence.pieces:
            assert chunk.position == end
            end += chunk.n_tokens
            actual.append(
                (chunk.doc_id, chunk.token_start, sequence.tokens[chunk.position : end])
            )
        assert not any(sequence.tokens[end:])
        assert sequence.capacity == (8 if end <= 8 else 32)
    non_null_tokens = [(doc_id, list(filter(None, ids or ()))) for doc_id, ids in rows]
    expected = [
        (doc_id, start, ids[start : start + 32])
        for doc_id, ids in non_null_tokens
        for start in range(0, len(ids), 32)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_training_sequences(spark):
    assert packing.build_training_sequences(
        corpus.make_documents_df(spark, []), F.split("text", " "), ""
    ).isEmpty()
