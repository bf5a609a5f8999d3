import pytest

from hourlake.plans import lake_checks
from tests.oracle import assert_same

CASES = [
    (lake_checks.pending_hours, lake_checks.PENDING_HOURS_SQL),
    (lake_checks.available_hours, lake_checks.AVAILABLE_HOURS_SQL),
    (lake_checks.slot_coverage_report, lake_checks.SLOT_COVERAGE_REPORT_SQL),
    (lake_checks.validate_archive_lines, lake_checks.VALIDATE_ARCHIVE_LINES_SQL),
    (lake_checks.schema_drift_report, lake_checks.SCHEMA_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lake_checks_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), sql, tables)


def test_pending_and_available_partition_the_manifest(spark, tables):
    pending = lake_checks.pending_hours(spark, tables).count()
    available = lake_checks.available_hours(spark, tables).count()
    assert pending + available == 31 * 24


def test_slot_publication_delay(spark, tables):
    assert_same(lake_checks.slot_publication_delay(spark, tables), lake_checks.SLOT_PUBLICATION_DELAY_SQL, tables)


def test_good_lines_are_staged_and_bad_ones_kept(spark, tmp_path):
    # Lines made up for this test, two of them broken on purpose.
    lines = ['{"id": 7, "type": "PushEvent", "created_at": "2026-01-05T23:30:00-01:00"}', "{oops", " ", '{"id": "8", "created_at": "junk"}']
    frame = spark.createDataFrame([("day=05/1.json.gz", i, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string")
    bad, staged = lake_checks.quarantine_archive_lines(frame, str(tmp_path / "judged"))
    assert sorted((r.line_no, r.reason, r.line) for r in bad.collect()) == [(1, "invalid_json", lines[1]), (3, "bad_created_at", lines[3])]
    assert [(r.line_no, r.id, str(r.date), r.hour) for r in staged.collect()] == [(0, "7", "2026-01-06", 0)]
