import json
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlake.llm import prefix_counts, queries, token_counts
from playlake.llm.tokenizer_families import select_counter_class
from tests.helpers import assert_same_rows, to_tuples
from tests.llm import corpus

# Fragments likely to expose bugs in normalization, pre-tokenization or BPE merging.
EDGE_CASE_FRAGMENTS = [
    *"aeilrstvmd'.!<|>19 \n\t\x1c\x85  İΣßẞé字😀½Å",
    *"̸ཱི̣́̈́각",
    *("<|endoftext|>", "<|startoftext|>", "</w>", "'RE", "'ll", "the", "ing", "aaaaa"),
    *("  ", "\n\n", "\r\n", " '", "'re", "2024", "\xa0", "\u180e", "\u3000", "...."),
]

WORD_ENDS = token_counts.TOKENIZER_FILE
LEADING_SPACES = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize(
    "path", [WORD_ENDS, LEADING_SPACES], indirect=True
)
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=16).map(
    "".join
) | st.text(max_size=12)


@pytest.fixture(scope="module")
def path(request):
    return Path(os.environ["TOKENIZER_DIR"], getattr(request, "param", WORD_ENDS))


def make_token_counter(path):
    tokenizer_config = json.loads(path.read_text("utf-8"))
    return select_counter_class(tokenizer_config)(tokenizer_config)


@pytest.fixture(scope="module")
def counter(path):
    return make_token_counter(path)


@pytest.fixture(scope="module")
def encoded(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def count_prefix_tokens(counter, text):
    return prefix_counts.counts_from_deltas(counter.tables([text])[0]).tolist()


@parametrize_tokenizers
@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(text=edge_case_texts)
def test_prefix_counts_match_reference_tokenizer(counter, encoded, text):
    assert count_prefix_tokens(counter, text) == [
        encoded(text[:length]) for length in range(len(text) + 1)
    ]


@parametrize_tokenizers
@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(edge_case_texts, min_size=20, max_size=40))
def test_batched_counts_match_individual_counts(counter, texts):
    assert counter.tables(texts) == [counter.tables([text])[0] for text in texts]


@parametrize_tokenizers
def test_small_blocks_and_cache_eviction_do_not_change_counts(
    counter, path, monkeypatch
):
    text = (
        corpus.generate_text(200, 1, "de")
        + " they'll"
        + "".join(corpus.generate_words(200, 2))
    )
    expected = count_prefix_tokens(counter, text)
    monkeypatch.setattr(prefix_counts, "MAX_STEPS", 7)
    monkeypatch.setattr(prefix_counts, "BLOCK_CHARACTERS", 257)
    assert count_prefix_tokens(make_token_counter(path), text) == expected


def test_sample_and_edge_case_documents_match_reference_tokenizer(
    spark, tiny_dir, tmp_path, encoded
):
    boundary_docs = corpus.make_numbered_documents(
        ["a " * 2048, "a " * 2049, "end<|endoftext|>"], 500
    )
    rows = (
        corpus.read_table_rows(tiny_dir)
        + corpus.make_edge_case_documents()
        + boundary_docs
    )
    result_df = queries.document_tokens(spark, corpus.write_corpus(tmp_path, rows))
    counts = [encoded(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), count, count > 2048)
        for row, count in zip(rows, counts, strict=True)
    ]
    assert_same_rows(to_tuples(result_df.drop("chars_within_limit")), expected)


def test_prefix_table_supports_truncation_and_token_budget_lookups(spark, encoded):
    text = "They're internationalization's friends"
    counts = [encoded(text[:length]) for length in range(len(text) + 1)]
    assert counts != sorted(counts)
    input_df = token_counts.count_tokens(
        corpus.make_documents_df(spark, corpus.make_numbered_documents([text]))
    ).select("prefix_table", F.explode(F.lit([None, *range(-1, 45)])).alias("number"))
    result_df = input_df.select(
        "number",
        token_counts.prefix_tokens("prefix_table", F.col("number")).alias("tokens"),
        token_counts.longest_prefix("prefix_table", F.col("number")).alias(
            "characters"
        ),
    )
    expected = [(None, None, None), (-1, 0, None)]
    for limit in range(45):
        lengths_within_budget = [
            length for length, count in enumerate(counts) if count <= limit
        ]
        expected.append((limit, encoded(text[:limit]), max(lengths_within_budget)))
    assert_same_rows(to_tuples(result_df), expected)


@pytest.mark.parametrize("path", [LEADING_SPACES], indirect=True)
def test_leading_space_bpe_counts_match_reference_tokenizer(
    spark, tiny_dir, path, encoded
):
    rows = corpus.read_table_rows(tiny_dir) + corpus.make_edge_case_documents()
    result_df = token_counts.count_tokens(
        corpus.make_documents_df(spark, rows), str(path)
    )
    expected = [(row["doc_id"], encoded(row["text"])) for row in rows]
    assert_same_rows(to_tuples(result_df.select("doc_id", "n_tokens")), expected)


@parametrize_tokenizers
@pytest.mark.parametrize(
    "change", [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": None}]
)
def test_rejects_unsupported_tokenizer(path, change):
    with pytest.raises(ValueError, match="byte-level BPE"):
        select_counter_class(json.loads(path.read_text("utf-8")) | change)


def test_empty_input_returns_no_rows(spark):
    assert token_counts.count_tokens(corpus.make_documents_df(spark, [])).isEmpty()
