import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture
def tables(tmp_path):
    """Write (ID, text) rows as ``documents`` and ``benchmark`` tables in a temp directory."""

    def write_tables(documents, benchmark=()) -> str:
        for name, id_column, rows in (
            ("documents", "doc_id", documents),
            ("benchmark", "item_id", benchmark),
        ):
            schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
