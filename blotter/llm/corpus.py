"""The documents table and helpers for joining per-document decisions back to it."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import NARROW_ROW_BYTES, join_stored_lookup
from blotter.sources.inputs import InputTable

DOCUMENTS = InputTable("documents")

# Composite key, since ids may be null or reused. Rows with the same key are the same document.
DOC_KEY = ["doc_id", "text_hash"]


def doc_id() -> Column:
    """Cast ``doc_id`` to long, regardless of the input's integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitised_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_key_columns() -> list[Column]:
    """Return the column expressions for ``DOC_KEY``."""
    return [doc_id(), F.xxhash64("text").alias("text_hash")]


def row_id() -> Column:
    """Return a unique row id. It is stable only once persisted; results must not depend on it."""
    return F.monotonically_increasing_id()


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders by ``doc_id`` (nulls last), then by ``tiebreakers``."""
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *tiebreakers)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Left-join ``docs`` to ``decisions``, nesting each document row in a ``doc`` struct.

    ``decisions`` must be a persisted table with at most one row per ``DOC_KEY``. The struct
    prevents name collisions between the caller's columns and the decision columns.
    """
    keyed_docs = docs.select(*doc_key_columns(), F.struct("*").alias("doc"))
    return join_stored_lookup(
        keyed_docs, decisions, DOC_KEY, spread_by=[], how="left", row_bytes=row_bytes
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an array of longs as a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
