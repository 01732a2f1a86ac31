"""Test the job entry points on the sample tables, some with synthetic duplicates added."""

import duckdb
import pytest

from opsflow.cli import discover_commands
from opsflow.llm import jobs, plain_sql
from tests.comparing import assert_same_rows, collect_rows

DUPLICATE_ROWS_SQL = {
    "pages": "SELECT * REPLACE (page_id + 9000 AS page_id) FROM {0} WHERE page_id % 7 = 0",
    "embeddings": """
        SELECT vec_id + 9000 * n, [(x + 0.04 * n)::FLOAT FOR x IN embedding], label
        FROM {0}, range(1, 4) steps(n) WHERE vec_id % 7 = 0
    """,
}


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (jobs.archive_pages, "pages", plain_sql.ARCHIVED_PAGES_SQL),
        (
            jobs.near_duplicate_embeddings,
            "embeddings",
            plain_sql.EMBEDDING_COMPONENTS_SQL,
        ),
    ],
    ids=DUPLICATE_ROWS_SQL,
)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job, name, sql):
    sample_path = f"'{sample_dir}/{name}.parquet'"
    with duckdb.connect() as conn:
        duplicates_sql = DUPLICATE_ROWS_SQL[name].format(sample_path)
        conn.sql(
            f"CREATE TABLE {name} AS FROM {sample_path} UNION ALL {duplicates_sql}"
        )
        conn.sql(f"COPY {name} TO '{tmp_path}/{name}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    result = job(spark, str(tmp_path)).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_each_operator_has_a_command():
    assert len(discover_commands(["opsflow.llm.jobs"])) == 10
