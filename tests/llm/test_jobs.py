"""Test every corpus job on empty tables and on rows where all columns except the ID are null."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.llm.__main__ import JOBS
from tests.together import run_checks_concurrently


def check(spark, folders: dict[int, str], job: str) -> None:
    for row_count, folder in folders.items():
        assert sorted(row[0] for row in JOBS[job](spark, folder).collect()) == list(
            range(row_count)
        )


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, tmp_path_factory):
    folders = {
        row_count: str(tmp_path_factory.mktemp("corpus")) for row_count in (0, 3)
    }
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        for row_count, folder in folders.items():
            table = pa.Table.from_pylist(
                [{schema.names[0]: row_id} for row_id in range(row_count)], schema
            )
            pq.write_table(table, f"{folder}/{name}.parquet")
    yield from run_checks_concurrently(request, partial(check, spark, folders))


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_id_for_empty_or_null_input(checks, job):
    checks[job].result()
