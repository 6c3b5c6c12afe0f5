from collections import Counter

import corpus_pipeline
from playlake.llm.steps import materialize
from playlake.llm.tables import read_documents
from tests.helpers import assert_same_rows, records, to_tuples
from tests.llm import corpus


def test_each_stage_transforms_previous_stage_output(spark, small_dir, tmp_path):
    # This is a fake credential used only for testing.
    doc_with_secret = corpus.make_document(
        5000, f"{corpus.generate_text(80, 1)} AKIA{'Q7ZL' * 4}"
    )
    rows = [
        *corpus.read_table_rows(small_dir),
        *corpus.make_edge_case_documents(),
        doc_with_secret,
    ]
    labels = corpus.read_table_rows(small_dir, "labels")
    data_dir = corpus.write_corpus(tmp_path, rows, labels)
    docs = read_documents(spark, data_dir)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_documents(spark, data_dir).dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs.append(records(docs))
    lang_filtered, deduplicated, masked, mixed, chunks = stage_outputs

    def count_ids(documents):
        return Counter(row["doc_id"] for row in documents)

    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    assert not {9000, 9001, 9002, 9003} & set(count_ids(lang_filtered))
    assert len(clean_ids - set(count_ids(lang_filtered))) <= 0.01 * len(clean_ids)

    assert (
        len({row["text"] for row in deduplicated})
        == len(deduplicated)
        < len(lang_filtered)
    )

    assert count_ids(masked) == count_ids(deduplicated)
    assert any("AKIA" in row["text"] for row in deduplicated)
    assert all(
        "AKIA" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in masked
    )

    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]} & set(
        count_ids(masked)
    )
    assert len(toxic_ids & set(count_ids(mixed))) < 0.6 * len(toxic_ids)
    assert len(
        clean_ids & set(count_ids(masked)) - set(count_ids(mixed))
    ) <= 0.01 * len(clean_ids)

    assert count_ids(
        chunk for chunk in chunks if chunk["token_start"] == 0
    ) == count_ids(mixed)
    word_count = sum(len(row["text"].encode().split()) for row in mixed)
    assert sum(chunk["n_tokens"] for chunk in chunks) == word_count
    assert_same_rows(to_tuples(corpus_pipeline.run(spark, data_dir)), to_tuples(docs))


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, [])).isEmpty()
