"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from issueflow import jobs
from issueflow.config import ExportConfig
from issueflow.operators import custom_fields, issues, links
from issueflow.sources import catalog, state, users
from issueflow.sources import issues as fetches
from tests.conftest import assert_same, data_root

P = jobs.DEFAULT_PROJECT
CFG = ExportConfig()

CASES = {
    "scan_issues": (jobs.scan_issues, fetches.SCAN_ISSUES_SQL),
    "split_failed_responses": (jobs.split_failed_responses, fetches.REJECTED_FETCHES_SQL),
    "dedupe_issues": (jobs.dedupe_issues, fetches.FIRST_VALID_FETCH_SQL),
    "refetch_candidates": (jobs.refetch_candidates, fetches.REFETCH_CANDIDATES_SQL),
    "scan_search_pages": (jobs.scan_search_pages, catalog.LISTED_KEYS_SQL),
    "scan_field_catalog": (jobs.scan_field_catalog, catalog.SCAN_FIELD_CATALOG_SQL),
    "scan_projects": (jobs.scan_projects, catalog.SCAN_PROJECTS_SQL),
    "allowed_fields": (jobs.allowed_fields, catalog.allowed_fields_sql(CFG)),
    "scan_users": (jobs.scan_users, users.SCAN_USERS_SQL),
    "flag_exempt_users": (jobs.flag_exempt_users, users.EXEMPT_USERS_SQL),
    "first_account_match": (jobs.first_account_match, users.FIRST_ACCOUNT_MATCH_SQL),
    "read_exemption_state": (jobs.read_exemption_state, state.EXEMPTION_STATE_SQL),
    "read_account_state": (jobs.read_account_state, state.ACCOUNT_STATE_SQL),
    "read_ledger": (jobs.read_ledger, state.LEDGER_KEYS_SQL),
    "filter_project": (jobs.filter_project, issues.project_issues_sql(P)),
    "order_issues": (jobs.order_issues, issues.ordered_issues_sql(P)),
    "page_issues": (jobs.page_issues, issues.ordered_issues_sql(P, 0, 100)),
    "hydrate_issues": (jobs.hydrate_issues, issues.HYDRATED_KEYS_SQL),
    "pluck_names": (jobs.pluck_names, issues.PLUCKED_NAMES_SQL),
    "project_issue_fields": (jobs.project_issue_fields, issues.SYSTEM_FIELDS_SQL),
    "listing_gaps": (jobs.listing_gaps, jobs.LISTING_GAPS_SQL),
    "extract_links": (jobs.extract_links, links.EXTRACTED_LINKS_SQL),
    "skip_processed": (jobs.skip_processed, links.UNLISTED_ISSUES_SQL),
    "link_closure": (jobs.link_closure, links.closure_sql(P)),
    "assign_external_ids": (jobs.assign_external_ids, links.external_ids_sql(P)),
    "export_membership": (jobs.export_membership, links.membership_sql(P)),
    "resolve_link_ids": (jobs.resolve_link_ids, links.resolved_links_sql(P)),
    "dedupe_links": (jobs.dedupe_links, links.deduped_links_sql(P)),
    "export_links": (jobs.export_links, links.numbered_links_sql(P)),
    "dangling_link_report": (jobs.dangling_link_report, links.dangling_links_sql(P)),
    "export_plan_by_project": (jobs.export_plan_by_project, links.EXPORT_PLAN_BY_PROJECT_SQL),
    "unpivot_custom_fields": (jobs.unpivot_custom_fields, custom_fields.UNPIVOTED_VALUES_SQL),
    "attach_field_catalog": (jobs.attach_field_catalog, custom_fields.attached_values_sql(CFG)),
    "field_usage_profile": (jobs.field_usage_profile, custom_fields.field_usage_sql(CFG)),
}

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = os.path.join(data_root(), scale)
    assert_same(job(spark, root), root, sql)
