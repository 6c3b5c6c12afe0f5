import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playlake.llm import embedding_dedup, queries
from tests.helpers import assert_same_rows, assert_same_table, to_tuples
from tests.llm import corpus

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row, strict=True)) for row in rows],
        EMBEDDINGS_SCHEMA,
    )


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(make_embeddings_table(rows)).withColumns(
        dict.fromkeys(corpus.CONFLICTING_COLUMNS, F.lit(0))
    )


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random, randomly scaled vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    orthogonal /= np.linalg.norm(orthogonal)
    return rng.uniform(0.5, 3) * (cosine * unit + math.sqrt(1 - cosine**2) * orthogonal)


def find_duplicates_with_sql(rows):
    with duckdb.connect() as conn:
        conn.register("embeddings", make_embeddings_table(rows))
        return conn.sql(queries.EMBEDDING_DUPLICATES_SQL).to_arrow_table()


def test_pairs_and_chains_near_threshold_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((1500, 32)))
    vectors += [make_vector_at_cosine(vector, 0.9805, rng) for vector in vectors[:100]]
    vectors += [
        make_vector_at_cosine(vector, 0.9795, rng) for vector in vectors[100:200]
    ]
    for _ in range(10):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.985, rng))
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    rows += [(5000, rows[0][1], 0), (5001, rows[0][1], 1)]
    pq.write_table(make_embeddings_table(rows), tmp_path / "embeddings.parquet")
    result = queries.embedding_duplicates(spark, str(tmp_path)).toArrow()
    assert_same_table(result, find_duplicates_with_sql(rows))
    assert result["kept"].to_pylist().count(False) == 111


def test_pass_count_adapts_to_anisotropic_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [make_vector_at_cosine(np.ones(64), 0.95, rng) for _ in range(1000)]
    vectors += [make_vector_at_cosine(vector, 0.9805, rng) for vector in vectors[:300]]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    skewed_df = make_embeddings_df(spark, rows)
    passes = embedding_dedup.estimate_num_passes(len(rows), 0.98, 16)
    fixed_pass_result = embedding_dedup.find_near_duplicate_vectors(
        skewed_df, window=16, passes=passes
    )
    assert fixed_pass_result.where("NOT kept").count() < 300
    result = embedding_dedup.find_near_duplicate_vectors(skewed_df, window=16)
    assert_same_table(result.toArrow(), find_duplicates_with_sql(rows))


def test_counts_all_edges_in_cluster_larger_than_window_block_and_task(spark, crowd):
    crowd(150)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(16)
    vectors = [
        make_vector_at_cosine(centre, rng.uniform(0.986, 0.9999), rng)
        for _ in range(200)
    ]
    rows = [
        (vec_id, vector.tolist(), 7)
        for vec_id, vector in enumerate(vectors + vectors[:30])
    ]
    result = embedding_dedup.find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), window=8, passes=3, block_vectors=40
    )
    assert_same_table(result, find_duplicates_with_sql(rows))


def test_window_spans_batch_and_partition_boundaries(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(vec_id, [vec_id + 1.0, vec_id + 1.0], 0) for vec_id in range(60)]
    result = embedding_dedup.find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), window=1, passes=1
    )
    assert_same_rows(
        to_tuples(result), [(vec_id, 59, 0, vec_id == 0) for vec_id in range(60)]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (31, [1.0, 2.0], 0),
        (31, [1.0, 2.0], 0),
        (30, [1e38, 2e38], 0),
        (None, [2.0, 4.0], 0),
    ]
    rows += [(None, [-1.0, 0.0], 0)]
    cluster = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    result = embedding_dedup.find_near_duplicate_vectors(
        make_embeddings_df(spark, rows)
    )
    assert_same_rows(to_tuples(result), [*singletons, *cluster, (None, 0, None, False)])


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.find_near_duplicate_vectors(
        make_embeddings_df(spark, []), passes=1
    ).isEmpty()


def test_pass_count_increases_with_vector_count():
    passes = [
        embedding_dedup.estimate_num_passes(10**power, 0.98, 256)
        for power in (2, 4, 10)
    ]
    assert passes == sorted(set(passes)) and passes[-1] < 60
