"""Shared corpus fixtures."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS
from wellsift.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory):
    """Copy the small corpus tables, appending the edge-case texts to the documents table."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if name == "documents":
            edge_case_rows = [
                {"doc_id": 10_000 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
