import duckdb
import pytest

from mendline.llm import queries
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_duplicates", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    result_df = query(spark, sample)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
