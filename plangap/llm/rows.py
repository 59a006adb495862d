"""Helpers for selecting document columns and joining operator decisions back to the source rows.

Operators select only the columns they need, so extra input columns never collide with their own.
Decisions are keyed by `doc_id` and `text_hash` to distinguish rows with null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.operators import lookup
from plangap.sources.workspace import stage_with_count

ROW_KEY = ("doc_id", "text_hash")

# Upper bound on the in-memory size of a row with a few numeric and hash columns.
_NARROW_ROW_BYTES = 128


def sanitised_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_keyed_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key, the given columns and the full sanitised text of each document."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *columns, sanitised_text()
    )


def can_broadcast_rows(n_rows: int) -> bool:
    """Return whether `n_rows` narrow rows (a few numbers and hashes) fit the broadcast limit."""
    return n_rows * _NARROW_ROW_BYTES <= lookup.MAX_BROADCAST_BYTES


def anti_join_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in `decisions`, preserving all columns."""
    return _join_on_row_key(docs, decisions, "left_anti")


def semi_join_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose row key is in `decisions`, preserving all columns."""
    return _join_on_row_key(docs, decisions, "left_semi")


def _join_on_row_key(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    keys, n_keys = stage_with_count(decisions.select(*ROW_KEY))
    if not n_keys:
        return docs.filter(F.lit(how == "left_anti"))
    keys = F.broadcast(keys) if can_broadcast_rows(n_keys) else keys
    hash_matches = F.xxhash64(docs["text"]) == keys["text_hash"]
    return docs.join(
        keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & hash_matches, how
    )
