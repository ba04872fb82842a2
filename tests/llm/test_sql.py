"""The deduplication queries match their reference SQL on sample data and edge cases."""

import math

import duckdb
import pytest

from loanlens.llm import queries, sql
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents, table

SQL_BY_QUERY = {
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.duplicate_documents: sql.DUPLICATE_DOCUMENTS,
    queries.duplicate_embeddings: sql.DUPLICATE_EMBEDDINGS,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    generator = TextGenerator(10)
    base = generator.text(200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generator.edited(base, edits) for edits in range(12)),
        base.upper(),
    ]
    make_documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    unit_vectors = [
        [math.cos(angle), math.sin(angle)] for angle in (0.8, 0, 0.4, 0.4, 2, 2.46)
    ]
    vectors = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0], *unit_vectors]
    embeddings = table(spark, enumerate(vectors), "vec_id long, embedding array<float>")
    embeddings.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, spark, query, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, data_dir), connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
        )
