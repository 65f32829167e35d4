"""Compare corpus jobs with their reference SQL on the sample corpus plus edge-case texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.llm.jobs import benchmark_overlap, exact_duplicates, near_duplicates
from rollcall.llm.jobs_sql import (
    BENCHMARK_OVERLAP_SQL,
    EXACT_DUPLICATES_SQL,
    NEAR_DUPLICATES_SQL,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

STATEMENTS = {
    near_duplicates: NEAR_DUPLICATES_SQL,
    exact_duplicates: EXACT_DUPLICATES_SQL,
    benchmark_overlap: BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job):
    with duckdb.connect() as connection:
        for name, id_column in {"documents": "doc_id", "benchmark": "item_id"}.items():
            table = pq.read_table(f"{sample_dir}/{name}.parquet")
            edge_case_rows = [
                {id_column: -index, "text": text}
                for index, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        expected = connection.execute(STATEMENTS[job])
        result_df = job(spark, str(tmp_path))
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df, expected.fetchall())
