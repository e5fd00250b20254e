"""Shared fixtures for the corpus tests."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from blotter.llm.pieces import read_model
from blotter.operators.skew import BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    """Return the rows of the sample corpus."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def library() -> SentencePieceProcessor:
    """Return a reference SentencePiece processor loaded with the default model."""
    return SentencePieceProcessor(model_proto=read_model())


@pytest.fixture
def as_if_large(spark: SparkSession, small_keys_are_hot: None) -> Iterator[None]:
    """Force the large-corpus code paths by disabling broadcasts and salting nearly every key."""
    spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)
