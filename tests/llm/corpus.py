"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row code hash node root copies guess found size _salt".split()
)

SYLLABLES = {
    "en": ["th", "er", "ing", "and", "ou", "wh", "sh"],
    "de": ["sch", "ung", "ei", "keit", "ü", "pf", "tz"],
    "ru": ["ст", "ов", "ни", "ра", "ж", "ый", "по"],
}


def generate_words(count, seed, lang="en"):
    """Generate ``count`` synthetic words in a language, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count, seed, lang="en"):
    return " ".join(generate_words(count, seed, lang))


def make_document(doc_id, text, lang="en", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_numbered_documents(texts, start_id=0):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_documents():
    """Build documents with nulls in every column, empty and long texts, duplicate rows and IDs."""
    duplicate = make_document(9005, generate_text(60, "repeated"))
    return [
        make_document(9000, None),
        make_document(9001, ""),
        make_document(9002, " \t\r\n\x0b\x0c"),
        make_document(9003, "12 + 34 = 46 !"),
        make_document(9004, "Ünï ÇØDE 字字 😀\x00 é", lang=None, source=None),
        duplicate,
        duplicate,
        make_document(9006, generate_text(50, "one of an id")),
        make_document(9006, generate_text(50, "other of an id")),
        make_document(None, generate_text(45, "no id")),
        make_document(None, None, None, None),
        make_document(-9007, generate_text(40_000, "long")),
        make_document(9008, "x" * 200_000),
    ]


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir, rows, labels=()):
    """Write the documents and labels tables as Parquet and return the directory."""
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), labels_schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def brute_force_components(num_nodes, has_edge):
    """Return each node's connected component in the graph defined by ``has_edge(i, j)``."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if j not in components[i] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def min_non_null(ids):
    return min((id_ for id_ in ids if id_ is not None), default=None)
