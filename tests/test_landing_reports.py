"""Landing-lake and audit reports against plain-Python versions of the same rules."""

import pytest

import bruteforce
from conftest import data_dir
from frames import assert_same
from orderlake.plans import audit_reports, landing_reports

REPORTS = {
    "split_landing_objects": landing_reports.split_landing_objects,
    "staging_hourly_revenue": landing_reports.staging_hourly_revenue,
    "late_staging_lines": landing_reports.late_staging_lines,
    "landing_current_orders": landing_reports.landing_current_orders,
    "landing_value_mismatches": landing_reports.landing_value_mismatches,
    "landing_failure_records": landing_reports.landing_failure_records,
    "landing_file_size_profile": landing_reports.landing_file_size_profile,
    "unnest_notifications": audit_reports.unnest_notifications,
    "audit_landing": audit_reports.audit_landing,
    "audit_from_object_listing": audit_reports.audit_from_object_listing,
    "audit_coverage_gaps": audit_reports.audit_coverage_gaps,
    "audit_mismatches": audit_reports.audit_mismatches,
    "notification_gaps": audit_reports.notification_gaps,
    "redelivered_notifications": audit_reports.redelivered_notifications,
    "match_staging_object_events": audit_reports.match_staging_object_events,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_landing_report_matches_bruteforce(spark, name, scale):
    base = data_dir(scale)
    actual = REPORTS[name](spark, base).toPandas()
    expected = bruteforce.landing_report(name, base)
    assert_same(actual, expected, list(actual.columns))
