"""Tests that results are unchanged when every Python task fails once after completing its work."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from plangap.llm.fixity import hash_replica
from plangap.llm.queries import TOKENIZER, build_packed_layout
from plangap.llm.simhash import group_by_simhash
from plangap.llm.token_store import read_token_store, write_token_store
from plangap.llm.warc import write_warc
from tests.llm.corpus import generate_edge_case_rows, documents


def stored_tokens(docs, folder):
    write_token_store(docs, folder, TOKENIZER, end_id=2)
    return read_token_store(docs.sparkSession, folder)


def packed_pieces(docs, folder):
    return build_packed_layout(docs)


def near_copies(docs, folder):
    return group_by_simhash(docs)


def archived_records(docs, folder):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    write_warc(pages_df, folder, datetime(2025, 5, 1, tzinfo=UTC))
    return hash_replica(docs.sparkSession, folder)


def fail_first_attempt(func, marker_file):
    def wrapper(batches):
        yield from func(batches)
        if TaskContext.get().attemptNumber() == 0:
            marker_file.touch()
            raise OSError("lost on purpose")

    return wrapper


@pytest.mark.parametrize(
    "job", [stored_tokens, packed_pieces, near_copies, archived_records]
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch, job):
    docs = documents(spark, generate_edge_case_rows()).coalesce(2)
    marker_file = tmp_path / "lost"
    expected = Counter(job(docs, str(tmp_path / "undisturbed")).collect())

    map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(
            df, fail_first_attempt(func, marker_file), schema
        ),
    )
    assert Counter(job(docs, str(tmp_path / "retried")).collect()) == expected
    assert expected and marker_file.exists()
