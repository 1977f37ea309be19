"""Raw JSON parsing jobs against reference SQL run by DuckDB."""

import pytest

from starmart.jobs import ingest as ingest_jobs
from starmart.plans import ingest
from tests.compare import assert_same_rows
from tests.conftest import duck_rows, scale_dir

CASES = [
    (ingest_jobs.log_ingest, ingest.LOG_INGEST_SQL),
    (ingest_jobs.catalog_ingest, ingest.CATALOG_INGEST_SQL),
    (ingest_jobs.infer_log_schema, ingest.INFER_LOG_SCHEMA_SQL),
    (ingest_jobs.epoch_from_string, ingest.EPOCH_FROM_STRING_SQL),
    (ingest_jobs.late_log_lines, ingest.LATE_LOG_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_reference_sql(spark, scale, job, sql):
    root = scale_dir(scale)
    assert_same_rows(job(spark, root), duck_rows(root, sql))
