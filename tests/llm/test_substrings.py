import random
import re
from collections import Counter

import duckdb
import pytest

from playlake.frames import create_small_df
from playlake.llm import queries, substrings
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    fail_first_task_attempt,
    records,
    to_tuples,
)
from tests.llm import corpus


def brute_force_dedup(rows, window):
    tokenized_docs = [
        tuple(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")) for row in rows
    ]
    ngram_counts = Counter(
        words[i : i + window]
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    expected = []
    for row, words in zip(rows, tokenized_docs, strict=True):
        starts = [
            i for i in range(len(words)) if ngram_counts[words[i : i + window]] > 1
        ]
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        )
        expected.append(
            (row["doc_id"], len(words), len(duplicate_positions), deduped_text)
        )
    return expected


def assert_matches_brute_force(spark, rows, window):
    result_df = substrings.remove_repeated_spans(
        corpus.make_documents_df(spark, rows), window
    )
    assert_same_rows(
        to_tuples(result_df.drop("removed")), brute_force_dedup(rows, window)
    )


def test_repeated_passages_match_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(queries.repeated_passages(spark, small_dir), expected)


def test_injected_duplicates_and_edge_cases_match_brute_force(spark, crowd):
    crowd(10)
    passage = corpus.generate_words(120, "passage")
    spans = [passage, passage[:35], passage[40:74], passage[30:90], passage[85:]] * 6
    texts = [
        " ".join(
            [
                *corpus.generate_words(seed, seed),
                *span,
                *corpus.generate_words(seed % 3 * 20, -seed - 1),
            ]
        )
        for seed, span in enumerate(spans)
    ]
    short_text = corpus.generate_text(34, "short")
    repeated_text = corpus.generate_text(40, "twice")
    texts += [
        f"a {short_text} b",
        f"c {short_text} d",
        f"{repeated_text} between\n{repeated_text}",
        repeated_text.upper(),
    ]
    texts += ["la " * 36, "lo " * 35, "tick\ttock " * 300]
    assert_matches_brute_force(
        spark,
        corpus.make_numbered_documents(texts) + corpus.make_edge_case_documents(),
        35,
    )


@pytest.mark.parametrize(("window", "letters"), [(2, 30), (9, 2)])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, window, letters):
    rng = random.Random(window)
    texts = [
        " ".join(str(rng.randrange(letters)) for _ in range(size)) for size in range(40)
    ]
    assert_matches_brute_force(spark, corpus.make_numbered_documents(texts), window)


def test_task_retries_do_not_change_result(spark):
    rows = corpus.make_numbered_documents(["a b c d", "x b c d", "p q r s"])
    docs_df = fail_first_task_attempt(
        corpus.make_documents_df(spark, rows).select("doc_id", "text").coalesce(1)
    )
    result_df = substrings.remove_repeated_spans(docs_df, 3)
    assert_same_rows(to_tuples(result_df.drop("removed")), brute_force_dedup(rows, 3))


def test_paths_end_at_branching_nodes(spark):
    texts = [b"a b c d e f", b"x b c d e y"]
    schema = {
        "stretch": "bigint",
        "digest": "binary",
        "copies": "bigint",
        "words": "binary",
    }
    spans_df = create_small_df(
        spark, [(span_id, text, 1, text) for span_id, text in enumerate(texts)], schema
    )
    paths = records(substrings.find_nonbranching_paths(spans_df, 3))
    path_texts = [
        b"".join(path["digest"].split()[path["start"] : path["stop"]]) for path in paths
    ]
    assert sorted(path_texts) == [b"abc", b"bcde", b"bcde", b"def", b"dey", b"xbc"]
    assert len({path["path"] for path in paths}) == 5


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    original_word_hashes = substrings._word_hashes
    monkeypatch.setattr(
        substrings,
        "_word_hashes",
        lambda words: original_word_hashes([word.lower() for word in words]),
    )
    texts = ["a b c d e", "A B C D E", "p q r s", "p q r s t"]
    result_df = substrings.remove_repeated_spans(
        corpus.make_documents_df(spark, corpus.make_numbered_documents(texts)), 3
    )
    removed_spans = dict(to_tuples(result_df.select("doc_id", "removed")))
    assert removed_spans == {0: [], 1: [], 2: [[0, 4]], 3: [[0, 4]]}


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_spans(
        corpus.make_documents_df(spark, [])
    ).isEmpty()
