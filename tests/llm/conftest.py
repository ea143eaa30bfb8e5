import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def generator() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def stored_documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
