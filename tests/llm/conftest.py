import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")


@pytest.fixture(scope="session")
def odd_corpus(data_dir, tmp_path_factory) -> str:
    """Copy the smallest sample corpus, add synthetic edge-case rows, and return its path."""
    tables = {
        name: pq.read_table(data_dir / "sf0.001" / f"{name}.parquet") for name in TABLES
    }
    first_text = tables["documents"]["text"][0].as_py()
    first_page = tables["pages"]["html"][0].as_py()
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "one  two",
        "one\vtwo",
        "É",
        "é",
        "a\0b \U0001f600",
    ]
    texts.append(first_text.upper())
    labels = [(-1, None, None), (-2, 0, 0), (10**9, 1, 1)]
    pages = [None, "", first_page, first_page, "a\r\n\r\nWARC/1.1\r\n\r\n\0é"]
    edge_case_rows = {
        "documents": [
            {"doc_id": -index, "text": text} for index, text in enumerate(texts, 1)
        ],
        "labels": [
            {"doc_id": doc_id, "quality": quality, "toxic": toxic}
            for doc_id, quality, toxic in labels
        ],
        "benchmark": [{"item_id": -1}, {"item_id": -2, "text": "..."}],
        "pages": [
            {"page_id": -index, "html": html} for index, html in enumerate(pages, 1)
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(data_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
