"""Reference SQL for the reports, written for DuckDB over the stored tables.

Each constant states what one report returns, independently of the Spark code,
over views named after the stored tables (``archive_lines``, ``published_scores``,
...).  The tests run both and compare.  Line parsing follows the same rule as the
library: a line is kept when it is one JSON object whose ``org`` and ``repo``,
where present, are objects or null.

Means of repository indexes follow the library's exact method: each term is
passive / (active + 1) rounded half up to 18 decimals (here in 128-bit integer
units of 1e-18), the terms are summed exactly, and the sum is turned into a
double through its decimal text.
"""

from __future__ import annotations

PARSED_EVENTS_CTE = """
raw_lines AS (
  SELECT file_name, line_no, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS kind,
         CASE WHEN json_valid(value) THEN json_type(value, '$.org') END AS org_kind,
         CASE WHEN json_valid(value) THEN json_type(value, '$.repo') END AS repo_kind
  FROM archive_lines
),
kept_lines AS (
  SELECT file_name, line_no, value FROM raw_lines
  WHERE kind = 'OBJECT'
    AND coalesce(org_kind IN ('OBJECT', 'NULL'), TRUE)
    AND coalesce(repo_kind IN ('OBJECT', 'NULL'), TRUE)
),
typed_lines AS (
  SELECT file_name, line_no, value, json_extract_string(value, '$.type') AS raw_type FROM kept_lines
),
events AS (
  SELECT file_name, line_no,
         coalesce(json_extract_string(value, '$.id'), '') AS event_id,
         coalesce(CASE WHEN raw_type LIKE '%Event' THEN left(raw_type, length(raw_type) - 5)
                       ELSE raw_type END, '') AS event_type,
         coalesce(json_extract_string(value, '$.org.login'), 'NO_ORG') AS org_login,
         coalesce(json_extract_string(value, '$.repo.name'), '') AS repo_name,
         coalesce(json_extract_string(value, '$.created_at'), '') AS created_at
  FROM typed_lines
)
"""

PASSIVE_LIST = "('Watch', 'Fork')"
ACTIVE_LIST = (
    "('Push', 'PullRequest', 'PullRequestReview', 'PullRequestReviewComment', 'CommitComment', "
    "'Create', 'Delete', 'Release', 'Gollum', 'Issues', 'IssueComment')"
)

COUNTS_CTE = f"""
repo_counts AS (
  SELECT org_login, repo_name,
         CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
         CAST(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count
  FROM events
  WHERE event_type IN {PASSIVE_LIST} OR event_type IN {ACTIVE_LIST}
  GROUP BY org_login, repo_name
),
scored AS (
  SELECT *, CAST(passive_count AS DOUBLE) / (active_count + 1) AS repo_hype_index,
         (CAST(passive_count AS HUGEINT) * 2000000000000000000 + (active_count + 1))
           // (2 * (active_count + 1)) AS term_units
  FROM repo_counts
)
"""

# Mean of the exact terms of a group, as a double.
EXACT_MEAN = (
    "CAST(CAST(sum(term_units) // 1000000000000000000 AS VARCHAR) || '.' || "
    "lpad(CAST(sum(term_units) % 1000000000000000000 AS VARCHAR), 18, '0') AS DOUBLE) / count(*)"
)

ORG_SCORES_CTE = f"""
org_scores AS (
  SELECT org_login, {EXACT_MEAN} AS avg_repo_hype_index,
         max(repo_hype_index) AS max_repo_hype_index, count(*) AS repo_count
  FROM scored GROUP BY org_login
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_E = _with(PARSED_EVENTS_CTE)
_S = _with(PARSED_EVENTS_CTE, COUNTS_CTE)
_O = _with(PARSED_EVENTS_CTE, COUNTS_CTE, ORG_SCORES_CTE)

PARSE_EVENTS_SQL = _E + "SELECT * FROM events"

DROP_MALFORMED_SQL = _E + "SELECT file_name, line_no, value FROM kept_lines"

CLASSIFY_EVENTS_SQL = _E + f"""
SELECT *, CASE WHEN event_type IN {PASSIVE_LIST} THEN 'passive'
               WHEN event_type IN {ACTIVE_LIST} THEN 'active' ELSE 'discarded' END AS event_class,
       CAST(event_type IN {PASSIVE_LIST} AS INTEGER) AS is_passive,
       CAST(event_type IN {ACTIVE_LIST} AS INTEGER) AS is_active
FROM events"""

FILTER_RELEVANT_EVENTS_SQL = _E + f"""
SELECT * FROM events WHERE event_type IN {PASSIVE_LIST} OR event_type IN {ACTIVE_LIST}"""

WITH_EVENT_DATE_SQL = _E + "SELECT *, split_part(created_at, 'T', 1) AS event_date FROM events"

INGEST_EVENT_TABLE_SQL = WITH_EVENT_DATE_SQL

REPO_ACTIVITY_COUNTS_SQL = _S + "SELECT * FROM repo_counts"

REPO_HYPE_INDEX_SQL = _S + (
    "SELECT org_login, repo_name, passive_count, active_count, repo_hype_index FROM scored"
)

ORG_AVG_HYPE_INDEX_SQL = _O + "SELECT org_login, avg_repo_hype_index FROM org_scores"

ORG_MAX_HYPE_INDEX_SQL = _O + "SELECT org_login, max_repo_hype_index FROM org_scores"

ORG_HYPE_SUMMARY_SQL = _O + "SELECT org_login, avg_repo_hype_index, repo_count FROM org_scores"

AVG_LEADERBOARD_SQL = _O + (
    "SELECT org_login, avg_repo_hype_index FROM org_scores "
    "ORDER BY avg_repo_hype_index DESC, org_login ASC"
)

MAX_LEADERBOARD_SQL = _O + (
    "SELECT org_login, max_repo_hype_index FROM org_scores "
    "ORDER BY max_repo_hype_index DESC, org_login ASC"
)

TOP_ORGS_BY_AVG_SQL = AVG_LEADERBOARD_SQL + " LIMIT 10"

TOP_ORGS_BY_MAX_SQL = MAX_LEADERBOARD_SQL + " LIMIT 10"

HYPE_BOTH_JOB_SQL = _O + (
    "SELECT org_login, avg_repo_hype_index, max_repo_hype_index, repo_count FROM org_scores"
)

RUN_COUNTS_SQL = _S + """
SELECT CAST(coalesce(sum(passive_count + active_count), 0) AS BIGINT) AS relevant_events,
       CAST(count(*) AS BIGINT) AS org_repo_pairs
FROM repo_counts"""

ORG_ACTIVITY_TOTALS_SQL = _S + """
SELECT org_login, CAST(sum(passive_count) AS BIGINT) AS passive_count,
       CAST(sum(active_count) AS BIGINT) AS active_count
FROM repo_counts GROUP BY org_login"""

ONE_SIDED_REPOS_SQL = _S + """
SELECT org_login, repo_name, passive_count, active_count,
       CASE WHEN active_count = 0 THEN 'passive_only' ELSE 'active_only' END AS side
FROM repo_counts WHERE active_count = 0 OR passive_count = 0"""

REPO_RANK_WITHIN_ORG_SQL = _S + """
SELECT org_login, repo_name, repo_hype_index,
       CAST(rank() OVER (PARTITION BY org_login ORDER BY repo_hype_index DESC) AS INTEGER) AS repo_rank
FROM scored"""

ORG_MAX_DENSE_RANK_SQL = _O + """
SELECT org_login, max_repo_hype_index,
       CAST(dense_rank() OVER (ORDER BY max_repo_hype_index DESC) AS INTEGER) AS dense_rank
FROM org_scores"""

PROFILE_SELECT = f"""
SELECT CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT event_type) AS BIGINT) AS event_type_count,
       CAST(count(DISTINCT org_login) AS BIGINT) AS org_count,
       CAST(count(DISTINCT repo_name) AS BIGINT) AS repo_count,
       CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
       CAST(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count,
       CAST(count(*) FILTER (WHERE event_type NOT IN {PASSIVE_LIST} AND event_type NOT IN {ACTIVE_LIST})
            AS BIGINT) AS discarded_count,
       CAST(count(*) FILTER (WHERE org_login = 'NO_ORG') AS BIGINT) AS no_org_count,
       CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}), 0) AS passive_active_ratio,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT repo_name), 0) AS avg_events_per_repo
FROM events"""

ARCHIVE_PROFILE_JOB_SQL = _E + PROFILE_SELECT

SAMPLE_HOUR_PROFILE_SQL = (
    _E.replace("FROM archive_lines", "FROM archive_lines WHERE file_name = '2024-01-01-0.json.gz'")
    + PROFILE_SELECT
)

TOTAL_EVENTS_SQL = _E + "SELECT CAST(count(*) AS BIGINT) AS total_events FROM events"

DISTINCT_EVENT_TYPES_SQL = _E + "SELECT DISTINCT event_type FROM events"

DISTINCT_ORG_COUNT_SQL = _E + "SELECT CAST(count(DISTINCT org_login) AS BIGINT) AS org_count FROM events"

DISTINCT_REPO_COUNT_SQL = _E + "SELECT CAST(count(DISTINCT repo_name) AS BIGINT) AS repo_count FROM events"

EVENT_CLASS_COUNTS_SQL = _E + f"""
SELECT CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
       CAST(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count,
       CAST(count(*) FILTER (WHERE event_type NOT IN {PASSIVE_LIST} AND event_type NOT IN {ACTIVE_LIST})
            AS BIGINT) AS discarded_count
FROM events"""

NO_ORG_EVENT_COUNT_SQL = _E + (
    "SELECT CAST(count(*) FILTER (WHERE org_login = 'NO_ORG') AS BIGINT) AS no_org_count FROM events"
)

PASSIVE_ACTIVE_RATIO_SQL = _E + f"""
SELECT CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}), 0) AS passive_active_ratio
FROM events"""

EVENT_TYPE_DISTRIBUTION_SQL = _E + """
SELECT event_type, CAST(count(*) AS BIGINT) AS event_count,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM events GROUP BY event_type ORDER BY event_count DESC, event_type ASC"""

EVENTS_PER_REPO_SQL = _E + (
    "SELECT repo_name, CAST(count(*) AS BIGINT) AS event_count FROM events GROUP BY repo_name"
)

AVG_EVENTS_PER_REPO_SQL = _E + (
    "SELECT CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT repo_name), 0) AS avg_events_per_repo "
    "FROM events"
)

TOP_REPOS_BY_EVENTS_SQL = EVENTS_PER_REPO_SQL + " ORDER BY event_count DESC, repo_name ASC LIMIT 10"

SHARED_REPO_NAMES_SQL = _E + """
SELECT repo_name, CAST(count(DISTINCT org_login) AS BIGINT) AS org_count,
       list_sort(list(DISTINCT org_login)) AS org_logins
FROM events GROUP BY repo_name HAVING count(DISTINCT org_login) >= 2"""

ORG_EVENT_TYPE_MATRIX_SQL = _E + """
SELECT org_login,
  CAST(count(*) FILTER (WHERE event_type = 'Watch') AS BIGINT) AS watch_count,
  CAST(count(*) FILTER (WHERE event_type = 'Fork') AS BIGINT) AS fork_count,
  CAST(count(*) FILTER (WHERE event_type = 'Push') AS BIGINT) AS push_count,
  CAST(count(*) FILTER (WHERE event_type = 'PullRequest') AS BIGINT) AS pull_request_count,
  CAST(count(*) FILTER (WHERE event_type = 'PullRequestReview') AS BIGINT) AS pull_request_review_count,
  CAST(count(*) FILTER (WHERE event_type = 'PullRequestReviewComment') AS BIGINT)
    AS pull_request_review_comment_count,
  CAST(count(*) FILTER (WHERE event_type = 'CommitComment') AS BIGINT) AS commit_comment_count,
  CAST(count(*) FILTER (WHERE event_type = 'Create') AS BIGINT) AS create_count,
  CAST(count(*) FILTER (WHERE event_type = 'Delete') AS BIGINT) AS delete_count,
  CAST(count(*) FILTER (WHERE event_type = 'Release') AS BIGINT) AS release_count,
  CAST(count(*) FILTER (WHERE event_type = 'Gollum') AS BIGINT) AS gollum_count,
  CAST(count(*) FILTER (WHERE event_type = 'Issues') AS BIGINT) AS issues_count,
  CAST(count(*) FILTER (WHERE event_type = 'IssueComment') AS BIGINT) AS issue_comment_count,
  CAST(count(*) FILTER (WHERE event_type NOT IN ('Watch', 'Fork', 'Push', 'PullRequest',
    'PullRequestReview', 'PullRequestReviewComment', 'CommitComment', 'Create', 'Delete', 'Release',
    'Gollum', 'Issues', 'IssueComment')) AS BIGINT) AS other_count
FROM events GROUP BY org_login"""

DAILY_ORG_HYPE_SQL = _E + f""",
day_counts AS (
  SELECT split_part(created_at, 'T', 1) AS event_date, org_login, repo_name,
         CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
         CAST(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count
  FROM events WHERE event_type IN {PASSIVE_LIST} OR event_type IN {ACTIVE_LIST}
  GROUP BY 1, 2, 3
),
day_scored AS (
  SELECT *, CAST(passive_count AS DOUBLE) / (active_count + 1) AS repo_hype_index,
         (CAST(passive_count AS HUGEINT) * 2000000000000000000 + (active_count + 1))
           // (2 * (active_count + 1)) AS term_units
  FROM day_counts
)
SELECT event_date, org_login, {EXACT_MEAN} AS avg_repo_hype_index,
       max(repo_hype_index) AS max_repo_hype_index, CAST(count(*) AS BIGINT) AS repo_count
FROM day_scored GROUP BY event_date, org_login"""

DAILY_HYPE_CHANGE_SQL = (
    "WITH daily AS ("
    + DAILY_ORG_HYPE_SQL
    + """),
valid AS (
  SELECT *, CAST(event_date AS DATE) AS d FROM daily
  WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(event_date AS DATE) IS NOT NULL
)
SELECT t.event_date, t.org_login, t.avg_repo_hype_index, p.avg_repo_hype_index AS prev_avg,
       t.avg_repo_hype_index - p.avg_repo_hype_index AS delta
FROM valid t JOIN valid p ON t.org_login = p.org_login AND p.d = t.d - INTERVAL 1 DAY"""
)

DUPLICATE_EVENT_IDS_SQL = _E + """
SELECT event_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS file_count,
       count(DISTINCT (event_type, org_login, repo_name, created_at)) = 1 AS same_content
FROM events WHERE event_id <> '' GROUP BY event_id HAVING count(*) >= 2"""

HOURLY_CLASS_COUNTS_SQL = _E + f""",
files AS (SELECT file_name, CAST(count(*) AS BIGINT) AS lines FROM archive_lines GROUP BY file_name),
kept AS (
  SELECT file_name,
         CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
         CAST(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count,
         CAST(count(*) FILTER (WHERE event_type NOT IN {PASSIVE_LIST} AND event_type NOT IN {ACTIVE_LIST})
              AS BIGINT) AS discarded_count,
         CAST(count(*) AS BIGINT) AS events
  FROM events GROUP BY file_name
)
SELECT f.file_name,
       regexp_extract(f.file_name, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{1,2}})\\.json\\.gz$', 1) AS file_date,
       CAST(regexp_extract(f.file_name, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{1,2}})\\.json\\.gz$', 2)
            AS INTEGER) AS file_hour,
       coalesce(k.passive_count, 0) AS passive_count, coalesce(k.active_count, 0) AS active_count,
       coalesce(k.discarded_count, 0) AS discarded_count, f.lines - coalesce(k.events, 0) AS bad_lines
FROM files f LEFT JOIN kept k USING (file_name)"""

MISSING_HOURS_SQL = _E + """,
expected AS (
  SELECT strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz' AS file_name
  FROM generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-03 23:00:00', INTERVAL 1 HOUR) s(h)
),
files AS (SELECT file_name, CAST(count(*) AS BIGINT) AS lines FROM archive_lines GROUP BY file_name),
kept AS (SELECT file_name, count(*) AS events FROM events GROUP BY file_name)
SELECT e.file_name, coalesce(f.lines, 0) AS lines,
       CASE WHEN f.lines IS NULL THEN 'missing' ELSE 'empty' END AS status
FROM expected e LEFT JOIN files f USING (file_name) LEFT JOIN kept k USING (file_name)
WHERE f.lines IS NULL OR coalesce(k.events, 0) = 0"""

ALIGN_SCORES_SQL = _O + """
SELECT o.org_login, o.avg_repo_hype_index AS left_value, p.score AS right_value
FROM org_scores o JOIN published_scores p
  ON p.org_login = o.org_login AND p.run_id = '2023-12-25-full' AND p.metric = 'avg'"""

SCORE_MISMATCHES_SQL = """
WITH l AS (SELECT metric, org_login, score FROM published_scores
           WHERE run_id = '2023-12-25-full' AND org_login IS NOT NULL AND score IS NOT NULL),
r AS (SELECT metric, org_login, score FROM published_scores
      WHERE run_id = '2023-12-25-rerun' AND org_login IS NOT NULL AND score IS NOT NULL)
SELECT l.metric, l.org_login, l.score AS left_value, r.score AS right_value,
       abs(l.score - r.score) AS abs_diff, 'value_mismatch' AS status
FROM l JOIN r USING (metric, org_login) WHERE abs(l.score - r.score) > 1e-6
UNION ALL
SELECT metric, org_login, score, NULL, NULL, 'only_left' FROM l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.metric = l.metric AND r.org_login = l.org_login)
UNION ALL
SELECT metric, org_login, NULL, score, NULL, 'only_right' FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.metric = l.metric AND r.org_login = l.org_login)"""

COMPARE_WITH_PUBLISHED_SQL = _O + """,
live AS (
  SELECT 'avg' AS metric, org_login, avg_repo_hype_index AS v FROM org_scores
  UNION ALL SELECT 'max', org_login, max_repo_hype_index FROM org_scores
),
pub AS (SELECT metric, org_login, score FROM published_scores
        WHERE run_id = '2023-12-25-full' AND metric IN ('avg', 'max')
          AND org_login IS NOT NULL AND score IS NOT NULL)
SELECT l.metric, l.org_login, l.v AS live_value, p.score AS published_value,
       abs(l.v - p.score) AS abs_diff, 'value_mismatch' AS status
FROM live l JOIN pub p USING (metric, org_login) WHERE abs(l.v - p.score) > 1e-6
UNION ALL
SELECT metric, org_login, v, NULL, NULL, 'only_live' FROM live l
WHERE NOT EXISTS (SELECT 1 FROM pub p WHERE p.metric = l.metric AND p.org_login = l.org_login)
UNION ALL
SELECT metric, org_login, NULL, score, NULL, 'only_published' FROM pub p
WHERE NOT EXISTS (SELECT 1 FROM live l WHERE p.metric = l.metric AND p.org_login = l.org_login)"""

RESULT_DIFFERENCE_SQL = _O + """,
l AS (SELECT org_login, max_repo_hype_index AS score FROM org_scores),
r AS (SELECT org_login, score FROM published_scores WHERE run_id = '2023-12-25-full' AND metric = 'max')
SELECT 'left' AS side, org_login, score FROM l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.org_login IS NOT DISTINCT FROM l.org_login
                                    AND r.score IS NOT DISTINCT FROM l.score)
UNION ALL
SELECT 'right', org_login, score FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.org_login IS NOT DISTINCT FROM l.org_login
                                    AND r.score IS NOT DISTINCT FROM l.score)"""

RESULTS_EQUAL_SQL = """
WITH tagged AS (
  SELECT metric, org_login, score, 1 AS side FROM published_scores WHERE run_id = '2023-12-25-full'
  UNION ALL
  SELECT metric, org_login, score, 2 FROM published_scores WHERE run_id = '2023-12-25-rerun'
),
per_row AS (
  SELECT metric, org_login, score, count(*) FILTER (WHERE side = 1) AS l, count(*) FILTER (WHERE side = 2) AS r
  FROM tagged GROUP BY ALL
)
SELECT CAST(coalesce(sum(l), 0) AS BIGINT) AS left_rows, CAST(coalesce(sum(r), 0) AS BIGINT) AS right_rows,
       CAST(coalesce(sum(l) FILTER (WHERE r = 0), 0) AS BIGINT) AS only_left,
       CAST(coalesce(sum(r) FILTER (WHERE l = 0), 0) AS BIGINT) AS only_right,
       count(*) FILTER (WHERE l <> r) = 0 AS is_equal
FROM per_row"""

PUBLISHED_SCORES_CHECK_SQL = """
WITH per_key AS (
  SELECT run_id, metric, org_login, count(*) AS n, count(*) FILTER (WHERE score IS NULL) AS null_scores,
         count(DISTINCT score) AS scores
  FROM published_scores GROUP BY run_id, metric, org_login
)
SELECT run_id, metric, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE org_login IS NULL), 0) AS BIGINT) AS null_org_rows,
       CAST(sum(null_scores) AS BIGINT) AS null_score_rows,
       CAST(count(*) FILTER (WHERE org_login IS NOT NULL) AS BIGINT) AS distinct_orgs,
       CAST(coalesce(sum(n) FILTER (WHERE org_login IS NOT NULL AND n > 1), 0) AS BIGINT) AS repeated_key_rows,
       CAST(count(*) FILTER (WHERE org_login IS NOT NULL AND scores >= 2) AS BIGINT) AS conflicting_keys
FROM per_key GROUP BY run_id, metric"""

RANK_CHANGES_SQL = _O + """,
live AS (SELECT org_login, rank() OVER (ORDER BY avg_repo_hype_index DESC) AS live_rank FROM org_scores),
pub AS (
  SELECT org_login, rank() OVER (ORDER BY score DESC) AS published_rank
  FROM (SELECT org_login, max(score) AS score FROM published_scores
        WHERE run_id = '2023-12-25-full' AND metric = 'avg' AND org_login IS NOT NULL AND score IS NOT NULL
        GROUP BY org_login)
)
SELECT org_login, CAST(live_rank AS BIGINT) AS live_rank, CAST(published_rank AS BIGINT) AS published_rank,
       CAST(published_rank - live_rank AS BIGINT) AS rank_change
FROM live JOIN pub USING (org_login)"""

QUARANTINE_BAD_LINES_SQL = _E + """
SELECT r.file_name, r.line_no, r.value,
       CASE WHEN regexp_full_match(r.value, '[ \\t\\n\\r\\f\\x0B]*') THEN 'empty'
            WHEN r.kind IS NULL THEN 'not_json'
            WHEN r.kind <> 'OBJECT' THEN 'not_object'
            ELSE 'bad_shape' END AS reason
FROM raw_lines r ANTI JOIN kept_lines k ON r.file_name = k.file_name AND r.line_no = k.line_no"""

DROPPED_LINES_PER_FILE_SQL = (
    "WITH q AS (" + QUARANTINE_BAD_LINES_SQL + ") "
    "SELECT file_name, reason, CAST(count(*) AS BIGINT) AS lines FROM q GROUP BY file_name, reason"
)

# Brute force: for every file, the leaderboard over the events of that file and
# all earlier files (by date and numeric hour), first 10 rows.
# The leaderboard after each hourly file, worked out anew each time.
_BOARDS = _E + f""",
hours AS (
  SELECT file_name,
         epoch(CAST(regexp_extract(file_name, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{1,2}})\\.json\\.gz$', 1) AS DATE))
           // 3600
         + CAST(regexp_extract(file_name, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{1,2}})\\.json\\.gz$', 2) AS BIGINT)
           AS hour
  FROM (SELECT DISTINCT file_name FROM archive_lines)
  WHERE regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{1,2}}\\.json\\.gz')
),
relevant AS (
  SELECT h.hour, e.org_login, e.repo_name, e.event_type
  FROM events e JOIN hours h USING (file_name)
  WHERE e.event_type IN {PASSIVE_LIST} OR e.event_type IN {ACTIVE_LIST}
),
prefix_counts AS (
  SELECT f.file_name, r.org_login, r.repo_name,
         CAST(count(*) FILTER (WHERE r.event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
         CAST(count(*) FILTER (WHERE r.event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count
  FROM hours f JOIN relevant r ON r.hour <= f.hour
  GROUP BY f.file_name, r.org_login, r.repo_name
),
prefix_scored AS (
  SELECT *, (CAST(passive_count AS HUGEINT) * 2000000000000000000 + (active_count + 1))
              // (2 * (active_count + 1)) AS term_units
  FROM prefix_counts
),
boards AS (
  SELECT file_name, org_login, {EXACT_MEAN} AS avg_repo_hype_index
  FROM prefix_scored GROUP BY file_name, org_login
)
"""

CUMULATIVE_TOP_ORGS_BY_HOUR_SQL = _BOARDS + """
SELECT file_name, position, org_login, avg_repo_hype_index FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY avg_repo_hype_index DESC, org_login)
                 AS INTEGER) AS position
  FROM boards)
WHERE position <= 10"""

INGEST_NEW_HOURS_SQL = _E + """
SELECT *, split_part(created_at, 'T', 1) AS event_date FROM events
WHERE file_name NOT IN (SELECT file_name FROM load_manifest WHERE status = 'succeeded')"""

STREAM_ORG_LEADERBOARD_SQL = _O + (
    "SELECT org_login, avg_repo_hype_index, max_repo_hype_index FROM org_scores "
    "ORDER BY avg_repo_hype_index DESC, org_login ASC"
)

# created_at as an instant: ISO-8601 with seconds, optional fraction, Z or +HH:MM.
ISO_INSTANT = (
    "CASE WHEN regexp_full_match(created_at, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') "
    "THEN TRY_CAST(created_at AS TIMESTAMPTZ) END"
)

FILE_HOUR = (
    "epoch(CAST(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\\.json\\.gz$', 1) AS DATE))"
    " // 3600 + CAST(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\\.json\\.gz$', 2)"
    " AS BIGINT)"
)

STREAM_HOURLY_CLASS_COUNTS_SQL = _E + f""",
timed AS (SELECT *, {ISO_INSTANT} AS ts FROM events)
SELECT CAST(date_trunc('hour', ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
       CAST(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count,
       CAST(count(*) FILTER (WHERE event_type NOT IN {PASSIVE_LIST} AND event_type NOT IN {ACTIVE_LIST})
            AS BIGINT) AS discarded_count
FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = _E + f""",
timed AS (
  SELECT file_name, {ISO_INSTANT} AS ts, to_timestamp(({FILE_HOUR}) * 3600) AS hour_start FROM events
)
SELECT file_name, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE ts < hour_start) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS undated_events,
       CAST(max(floor(epoch_us(hour_start) - epoch_us(ts)) // 1000000) FILTER (WHERE ts < hour_start)
            AS BIGINT) AS max_late_seconds
FROM timed GROUP BY file_name"""

STREAM_DEDUP_EVENTS_SQL = _E + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {FILE_HOUR}, line_no) AS copy_no FROM events
)
SELECT file_name, line_no, event_id, event_type, org_login, repo_name, created_at
FROM ranked WHERE event_id = '' OR copy_no = 1"""

# Lines of the January files as read back from gzip: one trailing CR belongs to the terminator.
SCAN_ARCHIVE_SQL = """
SELECT file_name, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
FROM archive_lines WHERE file_name LIKE '2024-01-%.json.gz'"""

SCAN_HOUR_RANGE_SQL = f"""
SELECT file_name, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
FROM archive_lines
WHERE regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{1,2}}\\.json\\.gz')
  AND {FILE_HOUR} BETWEEN epoch(TIMESTAMP '2024-01-01 02:00:00') // 3600 AND epoch(TIMESTAMP '2024-01-01 10:00:00') // 3600"""

SINK_RANKED_CSV_SQL = _O + """
SELECT CAST(row_number() OVER (ORDER BY avg_repo_hype_index DESC, org_login) AS BIGINT) AS position,
       org_login, avg_repo_hype_index
FROM org_scores ORDER BY position"""

ORG_HYPE_TREND_SQL = _E + f""",
hours AS (
  SELECT DISTINCT file_name, {FILE_HOUR} AS hour FROM archive_lines
  WHERE regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{1,2}}\\.json\\.gz')
),
relevant AS (
  SELECT h.hour, e.org_login, e.repo_name, e.event_type FROM events e JOIN hours h USING (file_name)
  WHERE e.event_type IN {PASSIVE_LIST} OR e.event_type IN {ACTIVE_LIST}
),
window_counts AS (
  SELECT w.hour AS end_hour, r.org_login, r.repo_name,
         CAST(count(*) FILTER (WHERE r.event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
         CAST(count(*) FILTER (WHERE r.event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count
  FROM (SELECT DISTINCT hour FROM hours) w JOIN relevant r ON r.hour > w.hour - 6 AND r.hour <= w.hour
  GROUP BY 1, 2, 3
),
window_scored AS (
  SELECT *, CAST(passive_count AS DOUBLE) / (active_count + 1) AS repo_hype_index,
         (CAST(passive_count AS HUGEINT) * 2000000000000000000 + (active_count + 1))
           // (2 * (active_count + 1)) AS term_units
  FROM window_counts
)
SELECT CAST(to_timestamp((end_hour - 5) * 3600) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
       CAST(to_timestamp((end_hour + 1) * 3600) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_end,
       org_login, {EXACT_MEAN} AS avg_repo_hype_index, max(repo_hype_index) AS max_repo_hype_index,
       CAST(count(*) AS BIGINT) AS repo_count
FROM window_scored GROUP BY end_hour, org_login"""

REPO_HYPE_OVER_THRESHOLD_SQL = _S + """
SELECT org_login, repo_name, passive_count, active_count, repo_hype_index FROM scored
WHERE repo_hype_index >= 2.0 AND passive_count >= 5
ORDER BY repo_hype_index DESC, passive_count DESC, org_login, repo_name"""

ORG_TOP10_STREAKS_SQL = (
    "WITH replay AS (" + CUMULATIVE_TOP_ORGS_BY_HOUR_SQL + f"""),
numbered AS (
  SELECT file_name, row_number() OVER (ORDER BY hour) AS file_no FROM (
    SELECT DISTINCT file_name, {FILE_HOUR} AS hour FROM archive_lines
    WHERE regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{1,2}}\\.json\\.gz'))
),
hits AS (
  SELECT r.org_login, n.file_name, n.file_no,
         n.file_no - row_number() OVER (PARTITION BY r.org_login ORDER BY n.file_no) AS island
  FROM replay r JOIN numbered n USING (file_name)
)
SELECT org_login, arg_min(file_name, file_no) AS first_file, arg_max(file_name, file_no) AS last_file,
       CAST(count(*) AS BIGINT) AS files
FROM hits GROUP BY org_login, island HAVING count(*) >= 6"""
)

ORG_RANK_VOLATILITY_SQL = _BOARDS + """,
ranked AS (
  SELECT org_login, (SELECT count(*) FROM hours o WHERE o.hour < h.hour) AS file_no,
         rank() OVER (PARTITION BY file_name ORDER BY round(avg_repo_hype_index, 9) DESC) AS place
  FROM boards JOIN hours h USING (file_name)
),
stepped AS (
  SELECT org_login, abs(place - lag(place) OVER (PARTITION BY org_login ORDER BY file_no)) AS move FROM ranked
)
SELECT org_login, count(move) AS steps, count(*) FILTER (WHERE move > 0) AS moves,
       CAST(coalesce(sum(move), 0) AS BIGINT) AS total_move, coalesce(max(move), 0) AS max_move
FROM stepped GROUP BY org_login"""

# Events with the login of who did them, '' if there is none.
_A = _E.replace(
    "AS created_at\n", "AS created_at,\n         coalesce(json_extract_string(value, '$.actor.login'), '') AS actor_login\n"
)

ATTENTION_CONVERSION_SQL = _A + f""",
timed AS (SELECT *, epoch_us({ISO_INSTANT}) AS instant FROM events WHERE actor_login <> ''),
firsts AS (
  SELECT org_login, repo_name, actor_login,
         min(instant) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS watched,
         min(instant) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS worked
  FROM timed WHERE instant IS NOT NULL GROUP BY ALL
)
SELECT org_login, repo_name, count(watched) AS watchers, count(worked) AS contributors,
       count(*) FILTER (WHERE worked > watched) AS converted,
       count(*) FILTER (WHERE worked > watched) / count(watched) AS conversion_rate,
       CAST(sum(worked - watched) FILTER (WHERE worked > watched) AS DOUBLE)
         / (count(*) FILTER (WHERE worked > watched) * 1e6) AS mean_delay_seconds
FROM firsts GROUP BY org_login, repo_name HAVING count(watched) > 0"""

CONTRIBUTOR_CONCENTRATION_SQL = _A + f""",
people AS (
  SELECT org_login, actor_login, count(*) AS made FROM events
  WHERE event_type IN {ACTIVE_LIST} AND actor_login <> '' AND NOT suffix(actor_login, '[bot]')
  GROUP BY ALL
),
ordered AS (
  SELECT org_login, made, sum(made) OVER (PARTITION BY org_login) AS total,
         row_number() OVER busiest AS place, sum(made) OVER busiest AS so_far
  FROM people WINDOW busiest AS (PARTITION BY org_login ORDER BY made DESC, actor_login ROWS UNBOUNDED PRECEDING)
)
SELECT org_login, CAST(max(total) AS BIGINT) AS active_events, count(*) AS contributors,
       max(made) / CAST(max(total) AS DOUBLE) AS top_share,
       min(place) FILTER (WHERE 2 * so_far >= total) AS half_count
FROM ordered GROUP BY org_login"""

HOLLOW_ATTENTION_SQL = _A + f""",
people AS (
  SELECT actor_login,
         count(DISTINCT event_id) FILTER (WHERE event_id <> '') + count(*) FILTER (WHERE event_id = '') AS events_made
  FROM events WHERE actor_login <> '' GROUP BY actor_login
),
watchers AS (SELECT DISTINCT org_login, repo_name, actor_login FROM events WHERE event_type IN {PASSIVE_LIST})
SELECT org_login, repo_name, count(*) AS watchers,
       count(*) FILTER (WHERE events_made = 1) AS single_event_watchers,
       count(*) FILTER (WHERE events_made = 1) / count(*) AS single_event_share
FROM watchers JOIN people USING (actor_login) GROUP BY org_login, repo_name"""

CLEAN_HYPE_JOB_SQL = _A + f""",
numbered AS (
  SELECT *, suffix(actor_login, '[bot]') AS bot,
         row_number() OVER (PARTITION BY event_id, suffix(actor_login, '[bot]') ORDER BY {FILE_HOUR}, line_no) AS copy
  FROM events
),
marked AS (
  SELECT *, NOT bot AND event_id <> '' AND copy > 1 AS repeated FROM numbered
  WHERE event_type IN {PASSIVE_LIST} OR event_type IN {ACTIVE_LIST}
),
sides AS (SELECT *, 'raw' AS side FROM marked UNION ALL SELECT *, 'clean' FROM marked WHERE NOT bot AND NOT repeated),
side_counts AS (
  SELECT side, org_login, repo_name,
         CAST(count(*) FILTER (WHERE event_type IN {PASSIVE_LIST}) AS BIGINT) AS passive_count,
         CAST(count(*) FILTER (WHERE event_type IN {ACTIVE_LIST}) AS BIGINT) AS active_count
  FROM sides GROUP BY ALL
),
side_terms AS (
  SELECT *, (CAST(passive_count AS HUGEINT) * 2000000000000000000 + (active_count + 1))
              // (2 * (active_count + 1)) AS term_units
  FROM side_counts
),
means AS (SELECT side, org_login, {EXACT_MEAN} AS mean FROM side_terms GROUP BY side, org_login),
placed AS (SELECT *, rank() OVER (PARTITION BY side ORDER BY round(mean, 9) DESC) AS place FROM means),
lost AS (
  SELECT org_login, count(*) FILTER (WHERE bot) AS bot_events, count(*) FILTER (WHERE repeated) AS repeated_events
  FROM marked GROUP BY org_login
)
SELECT org_login, r.mean AS raw_avg, c.mean AS clean_avg, r.place AS raw_rank, c.place AS clean_rank,
       bot_events, repeated_events
FROM (SELECT * FROM placed WHERE side = 'raw') r
LEFT JOIN (SELECT * FROM placed WHERE side = 'clean') c USING (org_login)
JOIN lost USING (org_login)"""
