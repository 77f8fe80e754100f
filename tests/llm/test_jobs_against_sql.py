"""Test corpus jobs against their reference SQL, on sample tables and synthetic edge cases."""

from math import cos, inf, nan, sin

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightlens.llm import jobs, jobs_sql
from flightlens.sources.datasets import table_path
from tests.helpers import assert_same_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, generate_text, words

SQL_BY_JOB = {
    jobs.embedding_duplicates: jobs_sql.EMBEDDING_CLUSTERS,
    jobs.archive_pages: jobs_sql.ARCHIVED_PAGES,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATE_CLUSTERS,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
}


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    items = [generate_text(1, 30), "Short, item!", "Short item", "", None]
    # Both chains cluster transitively: adjacent entries are similar, but the endpoints are not.
    texts = [
        " ".join(words(2, 400)[start : start + 200]) for start in range(0, 200, 20)
    ]
    vectors = [[cos(step / 6), sin(step / 6)] for step in range(10)]
    texts += [
        texts[0],
        texts[0],
        texts[0].upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a SHORT item",
    ]
    texts += [f"{generate_text(count, count)} {items[0]}" for count in (570, 571)]
    vectors += [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, 0.0, 0.0],
    ] * 2
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {
            "page_id": range(len(texts)),
            "url": [""] * len(texts),
            "html": texts,
        },
        "benchmark": {"item_id": range(8, 8 + len(items)), "text": items},
        "embeddings": {
            "vec_id": range(3 * len(vectors)),
            "embedding": 3 * vectors,
            "label": [label for label in (1, 2, None) for _ in vectors],
        },
    }
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("data", ["medium_data", "awkward_corpus"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_same_rows(job(spark, data_dir), expected)
