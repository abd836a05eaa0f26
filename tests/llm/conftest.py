"""Fixtures for small test corpora and the public tokenizers."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hazeline.llm.tokenizer import read_tokenizer


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory for document DataFrames of up to three partitions. Default ids start at 0."""

    def create_corpus(texts, ids=None, **extra_columns):
        columns = {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **{
                name: pa.repeat(value, len(texts))
                for name, value in extra_columns.items()
            },
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(3)

    return create_corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that tokenizes a whole text using only the tokenizers library."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tiny(snapshots):
    return str(snapshots / "sf0.001")


@pytest.fixture(scope="session")
def tiny_texts(tiny):
    """Return the smallest snapshot's texts, keyed and sorted by doc_id."""
    rows = pq.read_table(f"{tiny}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
