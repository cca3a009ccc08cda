"""Every table-based report agrees with its DuckDB reference SQL on stored tables."""

import math

import duckdb
import pytest

from orgpulse.plans import jobs, loads, reference_sql as R, reports, scoring

TABLES = ("archive_lines", "published_scores", "repo_counters", "load_manifest")

# (report, reference SQL, whether row order is part of the result)
CASES = {
    "parse_events": (reports.parse_events, R.PARSE_EVENTS_SQL, False),
    "drop_malformed": (reports.drop_malformed, R.DROP_MALFORMED_SQL, False),
    "quarantine_bad_lines": (reports.quarantine_bad_lines, R.QUARANTINE_BAD_LINES_SQL, False),
    "dropped_lines_per_file": (reports.dropped_lines_per_file, R.DROPPED_LINES_PER_FILE_SQL, False),
    "classify_events": (reports.classify_events, R.CLASSIFY_EVENTS_SQL, False),
    "filter_relevant_events": (reports.filter_relevant_events, R.FILTER_RELEVANT_EVENTS_SQL, False),
    "with_event_date": (reports.with_event_date, R.WITH_EVENT_DATE_SQL, False),
    "ingest_event_table": (loads.ingest_event_table, R.INGEST_EVENT_TABLE_SQL, False),
    "ingest_new_hours": (loads.ingest_new_hours_from_tables, R.INGEST_NEW_HOURS_SQL, False),
    "repo_activity_counts": (scoring.repo_activity_counts, R.REPO_ACTIVITY_COUNTS_SQL, False),
    "repo_hype_index": (scoring.repo_hype_index, R.REPO_HYPE_INDEX_SQL, False),
    "org_avg_hype_index": (scoring.org_avg_hype_index, R.ORG_AVG_HYPE_INDEX_SQL, False),
    "org_max_hype_index": (scoring.org_max_hype_index, R.ORG_MAX_HYPE_INDEX_SQL, False),
    "org_hype_summary": (scoring.org_hype_summary, R.ORG_HYPE_SUMMARY_SQL, False),
    "run_counts": (scoring.run_counts, R.RUN_COUNTS_SQL, False),
    "org_activity_totals": (scoring.org_activity_totals, R.ORG_ACTIVITY_TOTALS_SQL, False),
    "avg_leaderboard": (scoring.avg_leaderboard, R.AVG_LEADERBOARD_SQL, True),
    "max_leaderboard": (scoring.max_leaderboard, R.MAX_LEADERBOARD_SQL, True),
    "top_orgs_by_avg": (scoring.top_orgs_by_avg, R.TOP_ORGS_BY_AVG_SQL, True),
    "top_orgs_by_max": (scoring.top_orgs_by_max, R.TOP_ORGS_BY_MAX_SQL, True),
    "one_sided_repos": (scoring.one_sided_repos, R.ONE_SIDED_REPOS_SQL, False),
    "repo_rank_within_org": (scoring.repo_rank_within_org, R.REPO_RANK_WITHIN_ORG_SQL, False),
    "org_max_dense_rank": (scoring.org_max_dense_rank, R.ORG_MAX_DENSE_RANK_SQL, False),
    "daily_org_hype": (scoring.daily_org_hype, R.DAILY_ORG_HYPE_SQL, False),
    "daily_hype_change": (scoring.daily_hype_change, R.DAILY_HYPE_CHANGE_SQL, False),
    "archive_profile": (reports.archive_profile, R.ARCHIVE_PROFILE_JOB_SQL, False),
    "sample_hour_profile": (reports.sample_hour_profile, R.SAMPLE_HOUR_PROFILE_SQL, False),
    "total_events": (reports.total_events, R.TOTAL_EVENTS_SQL, False),
    "distinct_event_types": (reports.distinct_event_types, R.DISTINCT_EVENT_TYPES_SQL, False),
    "distinct_org_count": (reports.distinct_org_count, R.DISTINCT_ORG_COUNT_SQL, False),
    "distinct_repo_count": (reports.distinct_repo_count, R.DISTINCT_REPO_COUNT_SQL, False),
    "event_class_counts": (reports.event_class_counts, R.EVENT_CLASS_COUNTS_SQL, False),
    "no_org_event_count": (reports.no_org_event_count, R.NO_ORG_EVENT_COUNT_SQL, False),
    "passive_active_ratio": (reports.passive_active_ratio, R.PASSIVE_ACTIVE_RATIO_SQL, False),
    "event_type_distribution": (reports.event_type_distribution, R.EVENT_TYPE_DISTRIBUTION_SQL, True),
    "events_per_repo": (reports.events_per_repo, R.EVENTS_PER_REPO_SQL, False),
    "avg_events_per_repo": (reports.avg_events_per_repo, R.AVG_EVENTS_PER_REPO_SQL, False),
    "top_repos_by_events": (reports.top_repos_by_events, R.TOP_REPOS_BY_EVENTS_SQL, True),
    "shared_repo_names": (reports.shared_repo_names, R.SHARED_REPO_NAMES_SQL, False),
    "org_event_type_matrix": (reports.org_event_type_matrix, R.ORG_EVENT_TYPE_MATRIX_SQL, False),
    "duplicate_event_ids": (reports.duplicate_event_ids, R.DUPLICATE_EVENT_IDS_SQL, False),
    "hourly_class_counts": (reports.hourly_class_counts, R.HOURLY_CLASS_COUNTS_SQL, False),
    "missing_hours": (reports.missing_hours, R.MISSING_HOURS_SQL, False),
    "late_arrivals": (reports.late_arrivals, R.LATE_ARRIVALS_SQL, False),
    "align_scores": (reports.align_scores, R.ALIGN_SCORES_SQL, False),
    "score_mismatches": (reports.score_mismatches, R.SCORE_MISMATCHES_SQL, False),
    "result_difference": (reports.result_difference, R.RESULT_DIFFERENCE_SQL, False),
    "results_equal": (reports.results_equal, R.RESULTS_EQUAL_SQL, False),
    "published_scores_check": (reports.published_scores_check, R.PUBLISHED_SCORES_CHECK_SQL, False),
    "rank_changes": (reports.rank_changes, R.RANK_CHANGES_SQL, False),
    "compare_with_published": (loads.compare_with_published, R.COMPARE_WITH_PUBLISHED_SQL, False),
    "cumulative_top_orgs_by_hour": (reports.cumulative_top_orgs_by_hour, R.CUMULATIVE_TOP_ORGS_BY_HOUR_SQL, False),
    "sink_ranked_csv": (jobs.sink_ranked_csv, R.SINK_RANKED_CSV_SQL, False),
    "org_hype_trend": (reports.org_hype_trend, R.ORG_HYPE_TREND_SQL, False),
    "org_top10_streaks": (reports.org_top10_streaks, R.ORG_TOP10_STREAKS_SQL, False),
    "org_rank_volatility": (reports.org_rank_volatility, R.ORG_RANK_VOLATILITY_SQL, False),
    "attention_conversion": (reports.attention_conversion, R.ATTENTION_CONVERSION_SQL, False),
    "contributor_concentration": (reports.contributor_concentration, R.CONTRIBUTOR_CONCENTRATION_SQL, False),
    "hollow_attention": (reports.hollow_attention, R.HOLLOW_ATTENTION_SQL, False),
    "clean_hype_job": (jobs.clean_hype_job, R.CLEAN_HYPE_JOB_SQL, False),
    "repo_hype_over_threshold": (scoring.repo_hype_over_threshold, R.REPO_HYPE_OVER_THRESHOLD_SQL, True),
}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else (None if isinstance(v, float) and math.isnan(v) else v) for v in row)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_reference(spark, tables, name):
    folder, con = tables
    report, sql, ordered = CASES[name]
    got = [_norm(r) for r in report(spark, folder).collect()]
    expected = [_norm(r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert got == expected
