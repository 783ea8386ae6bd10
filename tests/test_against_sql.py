"""Each job's result equals its expected-result SQL, run by DuckDB over the same tables."""

import contextlib

import pytest

from changeline.plans import landing, reports, sql_text
from tests.conftest import assert_same_rows, data_dir

# Jobs whose contract leaves a choice open (which of several tied rows is
# kept) match the SQL on the regular table sets only.
TIE_OPEN = [
    (reports.event_day_page_changes_from_tables, "event_day_page_changes"),
    (landing.dedup_landed_from_tables, "dedup_landed"),
]


@pytest.mark.parametrize("job,sql", TIE_OPEN, ids=[c[0].__name__ for c in TIE_OPEN])
def test_tie_open_job_matches_sql(spark, job, sql):
    base = data_dir("sf0.01")
    assert_same_rows(job(spark, base), sql_text(sql), base)
