from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playlake.llm import queries, sharding
from tests.helpers import assert_same_rows, read_data_files, records, to_tuples
from tests.llm import corpus


def reference_extendible_hashing(rows, max_bytes):
    """Assign shards by extendible hashing: insert rows in order and split overflowing buckets."""
    buckets = {"": []}
    for row in rows:
        prefix = next(prefix for prefix in buckets if row["bits"].startswith(prefix))
        buckets[prefix].append(row)
        pending = [prefix]
        while pending:
            prefix = pending.pop()
            if (
                len(buckets[prefix]) > 1
                and sum(doc["n_bytes"] for doc in buckets[prefix]) > max_bytes
            ):
                bucket = buckets.pop(prefix)
                for child in (prefix + "0", prefix + "1"):
                    buckets[child] = [
                        doc for doc in bucket if doc["bits"].startswith(child)
                    ]
                    pending.append(child)
    return {
        row["doc_id"]: "b" + prefix
        for prefix, bucket in buckets.items()
        for row in bucket
    }


def make_documents(count):
    return corpus.make_numbered_documents(
        corpus.generate_text(1 + seed % 40, seed) for seed in range(count)
    )


@pytest.mark.parametrize("max_bytes", [300, 5000, 10**9])
def test_shards_match_reference_extendible_hashing(spark, max_bytes):
    sharded_df = sharding.assign_shards(
        corpus.make_documents_df(spark, make_documents(400)), max_bytes
    )
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    rows = records(sharded_df.withColumn("bits", hash_bits))
    assert len(rows) == 400 and all(
        row["depth"] == len(row["shard"]) - 1 for row in rows
    )
    assert {
        row["doc_id"]: row["shard"] for row in rows
    } == reference_extendible_hashing(rows, max_bytes)


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        sharding.assign_shards(
            corpus.make_documents_df(spark, make_documents(count)), 5000
        )
        for count in (200, 300)
    )
    before, after = (
        dict(to_tuples(df.select("doc_id", "shard"))) for df in (before, after)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_edge_cases_and_duplicates_round_trip_within_shard_size_limit(spark, tmp_path):
    rows = (
        corpus.make_edge_case_documents()
        + make_documents(50)
        + [corpus.make_document(7, "é" * 46)] * 500
    )
    docs = corpus.make_documents_df(spark, rows).withColumn("shard", F.lit(1))
    sharded_df = sharding.assign_shards(docs, 4000)
    output_dir = tmp_path / "shards"
    written_df = sharding.write_shards(sharded_df, str(output_dir))
    original_df = docs.drop("shard")
    assert_same_rows(
        to_tuples(written_df.select(*original_df.columns)), to_tuples(original_df)
    )

    sizes_by_shard = defaultdict(list)
    for row in records(written_df):
        assert (
            row["n_bytes"] == len((row["text"] or "").encode()) + sharding.RECORD_BYTES
        )
        sizes_by_shard[row["shard"]].append(row["n_bytes"])
    assert all(
        sum(sizes) <= 4000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(read_data_files(output_dir)) == len(sizes_by_shard) < 40
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(sharded_df, str(output_dir))


def test_every_sample_document_is_in_one_shard(spark, tiny_dir):
    result = queries.document_shards(spark, tiny_dir)
    assert_same_rows(
        to_tuples(result.select("doc_id")), [(doc_id,) for doc_id in range(200)]
    )


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert queries.document_shards(spark, corpus.write_corpus(tmp_path, [])).isEmpty()
