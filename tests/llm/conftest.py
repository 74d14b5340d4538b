from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def medium_dir(small_dir) -> str:
    return str(Path(small_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def large_dir(small_dir) -> str:
    return str(Path(small_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def given_rows():
    """Return a function that reads selected columns of a Parquet table as row tuples."""

    def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(
                    Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
                )
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
