"""Tests that compare the table-level queries with independently computed results."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from plangap.llm import queries
from plangap.llm.crosscheck import load_corpus_sql
from plangap.llm.simhash import fingerprint
from plangap.sources.parquet import table_path
from tests.compare import assert_matches_sql, collect_rows


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.embedding_components]
)
def test_query_matches_reference_sql(spark, medium, query):
    assert_matches_sql(query(spark, medium), medium, load_corpus_sql(query))


def test_checksums_and_fingerprints_are_unsigned(spark, small, token_ids):
    docs = pq.read_table(table_path(small, "documents")).sort_by("doc_id").to_pylist()
    token_arrays = [np.array([*token_ids(doc["text"]), 2], "<u4") for doc in docs]
    offsets = accumulate(map(len, token_arrays), initial=0)
    assert sorted(collect_rows(queries.stored_token_ids(spark, small))) == [
        (doc["doc_id"], offset, len(tokens), zlib.crc32(tokens))
        for doc, offset, tokens in zip(docs, offsets, token_arrays)
    ]
    assert dict(
        collect_rows(queries.simhash_components(spark, small), "doc_id", "fingerprint")
    ) == {doc["doc_id"]: f"{fingerprint(doc['text']) % 2**64:016x}" for doc in docs}


def test_base_phrases_are_counted_even_when_suppressed(spark, data_dir):
    # Synthetic license notices.
    texts = [
        None,
        "An MIT license; the Apache License 2.0; the lesser general public license.",
    ]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    docs.write.parquet(table_path(str(data_dir), "documents"))
    assert sorted(collect_rows(queries.license_labels(spark, str(data_dir)))) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 13, 3, 1, 10, "apache,gpl,mit", "apache,apache-2.0,gpl,lgpl,mit", 0.9),
    ]
