"""Reference SQL (DuckDB dialect) for the log jobs.

The run parser is stated as a recursive query that steps through each log
file one rule line at a time, so it is independent of the parallel scan it
checks. Numbers are read with TRY_CAST: this SQL states results, and the
failure on unreadable numbers is tested separately.
"""

from __future__ import annotations

# Rule lines of each file in line order, with their pattern flags and captures,
# then the machine's state after every line: whether a run is open, the run
# count, the open run's fields, and what the line did.
SCAN_TEMPLATE = r"""
WITH RECURSIVE l AS (
  SELECT file_path, file_name, line_no, line,
         row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS i,
         coalesce(regexp_matches(line, '\[INFO\] rule: \w*, entrypoints: \d*'), false) AS b,
         coalesce(regexp_matches(line, '\[INFO\] rule: \w*, issues: \d*'), false) AS s,
         coalesce(regexp_matches(line, '\[INFO\] rule:.*done'), false) AS d,
         regexp_extract(line, '\[INFO\] rule: (\w*), entrypoints: (\d*)', 1) AS br,
         regexp_extract(line, '\[INFO\] rule: (\w*), entrypoints: (\d*)', 2) AS bn,
         regexp_extract(line, '\[INFO\] rule: (\w*), issues: (\d*)', 2) AS sn
  FROM analysis_log_lines {where}
),
m(file_path, file_name, i, line_no, line, b, s, d, bn, sn,
  inside, block_no, rule, en, isn, opened_line_no, ib, opens, closes) AS (
  SELECT DISTINCT file_path, NULL::VARCHAR, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR,
         false, false, false, NULL::VARCHAR, NULL::VARCHAR,
         false, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::BIGINT,
         false, false, false
  FROM l
  UNION ALL
  SELECT l.file_path, l.file_name, l.i, l.line_no, l.line, l.b, l.s, l.d, l.bn, l.sn,
         CASE WHEN m.inside THEN NOT l.d ELSE l.b END,
         m.block_no + CASE WHEN NOT m.inside AND l.b THEN 1 ELSE 0 END,
         CASE WHEN m.inside THEN m.rule WHEN l.b THEN l.br END,
         CASE WHEN m.inside THEN m.en WHEN l.b THEN l.bn END,
         CASE WHEN m.inside THEN (CASE WHEN l.s THEN l.sn ELSE m.isn END) END,
         CASE WHEN m.inside THEN m.opened_line_no WHEN l.b THEN l.line_no END,
         m.inside, NOT m.inside AND l.b, m.inside AND l.d
  FROM m JOIN l ON l.file_path = m.file_path AND l.i = m.i + 1
),
scan AS (SELECT * FROM m WHERE i > 0),
runs AS (
  SELECT file_name AS projectName, rule AS ruleId,
         TRY_CAST(en AS BIGINT) AS entryPointCount,
         coalesce(TRY_CAST(isn AS BIGINT), 0) AS issueCount
  FROM scan WHERE closes
)
"""

# The scan over rule lines only (other lines never change the state) and
# over every line, for reports of all lines read inside a run.
SCAN_CTE = SCAN_TEMPLATE.replace("{where}", "WHERE contains(line, '[INFO] rule:')")
SCAN_ALL_LINES_CTE = SCAN_TEMPLATE.replace("{where}", "")

# A captured number that cannot be read as a 32-bit count.
_BAD = "({x} = '' OR length(ltrim({x}, '0')) > 10 OR (length(ltrim({x}, '0')) = 10 AND ltrim({x}, '0') > '2147483647'))"

CLASSIFY_LOG_LINES_SQL = r"""
SELECT file_path, line_no,
       coalesce(regexp_matches(line, '\[INFO\] rule: \w*, entrypoints: \d*'), false) AS is_begin,
       coalesce(regexp_matches(line, '\[INFO\] rule: \w*, issues: \d*'), false) AS is_issues,
       coalesce(regexp_matches(line, '\[INFO\] rule:.*done'), false) AS is_done,
       CASE WHEN regexp_matches(line, '\[INFO\] rule: \w*, entrypoints: \d*')
            THEN regexp_extract(line, '\[INFO\] rule: (\w*), entrypoints: (\d*)', 1) END AS begin_rule_id,
       CASE WHEN regexp_matches(line, '\[INFO\] rule: \w*, entrypoints: \d*')
            THEN regexp_extract(line, '\[INFO\] rule: (\w*), entrypoints: (\d*)', 2) END AS begin_number,
       CASE WHEN regexp_matches(line, '\[INFO\] rule: \w*, issues: \d*')
            THEN regexp_extract(line, '\[INFO\] rule: (\w*), issues: (\d*)', 1) END AS issues_rule_id,
       CASE WHEN regexp_matches(line, '\[INFO\] rule: \w*, issues: \d*')
            THEN regexp_extract(line, '\[INFO\] rule: (\w*), issues: (\d*)', 2) END AS issues_number
FROM analysis_log_lines
"""

RULE_LOG_STATS_SQL = SCAN_CTE + "SELECT * FROM runs"

ASSIGN_RULE_BLOCKS_SQL = SCAN_ALL_LINES_CTE + """
SELECT file_path, line_no, block_no, opens, closes FROM scan WHERE opens OR ib
"""

UNCLOSED_RULE_BLOCKS_SQL = SCAN_CTE + """
SELECT file_path, file_name AS projectName, rule AS ruleId,
       TRY_CAST(en AS BIGINT) AS entryPointCount, coalesce(TRY_CAST(isn AS BIGINT), 0) AS issueCount,
       opened_line_no
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY i DESC) AS last FROM scan)
WHERE last = 1 AND inside
"""

STRAY_RULE_LINES_SQL = SCAN_CTE + """
SELECT file_path, line_no,
       CASE WHEN NOT ib AND NOT b THEN 'outside' ELSE 'inside' END AS state, line
FROM scan
WHERE (b OR s OR d) AND ((NOT ib AND NOT b) OR (ib AND NOT s AND NOT d))
"""

LOG_NUMBER_ERRORS_SQL = SCAN_CTE + f"""
SELECT file_path, line_no,
       CASE WHEN opens THEN 'entrypoints' ELSE 'issues' END AS field,
       CASE WHEN opens THEN bn ELSE sn END AS number, line
FROM scan
WHERE (opens AND {_BAD.format(x='bn')}) OR (ib AND s AND {_BAD.format(x='sn')})
"""

RULE_LOG_STATS_QUARANTINED_SQL = SCAN_CTE + f"""
SELECT file_name AS projectName, rule AS ruleId,
       CAST(en AS BIGINT) AS entryPointCount, coalesce(CAST(isn AS BIGINT), 0) AS issueCount
FROM scan WHERE closes AND file_path NOT IN (
  SELECT file_path FROM scan
  WHERE (opens AND {_BAD.format(x='bn')}) OR (ib AND s AND {_BAD.format(x='sn')}))
"""

PROJECTS_WITHOUT_RULE_RUNS_SQL = SCAN_CTE + """
SELECT f.file_path, f.file_name, coalesce(c.n, 0) AS line_count, f.read_error
FROM source_files f
LEFT JOIN (SELECT file_path, count(*) AS n FROM analysis_log_lines GROUP BY file_path) c
  ON c.file_path = f.file_path
WHERE f.kind = 'log' AND f.file_path NOT IN (SELECT file_path FROM scan WHERE closes)
"""

RULE_STATS_BY_RULE_SQL = SCAN_CTE + """
SELECT ruleId, count(*) AS runs, count(DISTINCT projectName) AS projects,
       sum(entryPointCount) AS entry_points, sum(issueCount) AS issues
FROM runs GROUP BY ruleId
"""

RULE_STATS_BY_PROJECT_SQL = SCAN_CTE + """
SELECT projectName, count(*) AS runs, count(DISTINCT ruleId) AS rules,
       sum(entryPointCount) AS entry_points, sum(issueCount) AS issues
FROM runs GROUP BY projectName
"""

RULE_STATS_TABLE_APPEND_SQL = SCAN_CTE + """
SELECT projectName, ruleId, entryPointCount, issueCount FROM rule_stats_loaded
UNION ALL SELECT * FROM runs
"""

RULE_STATS_UPSERT_SQL = SCAN_CTE + """
SELECT projectName, ruleId, entryPointCount, issueCount FROM rule_stats_loaded
WHERE projectName NOT IN (SELECT file_name FROM analysis_log_lines)
UNION ALL SELECT * FROM runs
"""

ALREADY_LOADED_PROJECTS_SQL = SCAN_CTE + """
SELECT p.projectName, lo.n AS loaded_rows, coalesce(nw.n, 0) AS new_rows
FROM (SELECT DISTINCT file_name AS projectName FROM analysis_log_lines) p
JOIN (SELECT projectName, count(*) AS n FROM rule_stats_loaded GROUP BY projectName) lo
  ON lo.projectName = p.projectName
LEFT JOIN (SELECT projectName, count(*) AS n FROM runs GROUP BY projectName) nw
  ON nw.projectName = p.projectName
"""

RULE_ISSUE_CHANGES_SQL = SCAN_CTE + """
SELECT a.projectName, a.ruleId, a.runs AS loaded_runs, a.issues AS loaded_issues,
       b.runs AS new_runs, b.issues AS new_issues
FROM (SELECT projectName, ruleId, count(*) AS runs, coalesce(sum(issueCount), 0) AS issues
      FROM rule_stats_loaded WHERE ruleId IS NOT NULL GROUP BY ALL) a
JOIN (SELECT projectName, ruleId, count(*) AS runs, coalesce(sum(issueCount), 0) AS issues
      FROM runs GROUP BY ALL) b
  ON a.projectName = b.projectName AND a.ruleId = b.ruleId
"""

RULE_STATS_LOADED_REPEATS_SQL = """
SELECT projectName, ruleId, entryPointCount, issueCount, count(*) AS copies
FROM rule_stats_loaded GROUP BY ALL HAVING count(*) >= 2
"""

SUMMARIZE_RULE_BLOCKS_SQL = SCAN_CTE + """
SELECT file_path, file_name, block_no, ruleId, entryPointCount, issueCount, closed, opened_line_no
FROM (
  SELECT file_path, any_value(file_name) AS file_name, block_no,
         any_value(rule) AS ruleId, TRY_CAST(any_value(en) AS BIGINT) AS entryPointCount,
         coalesce(TRY_CAST(arg_max(isn, i) AS BIGINT), 0) AS issueCount,
         bool_or(closes) AS closed, min(opened_line_no) AS opened_line_no
  FROM scan WHERE opens OR ib GROUP BY file_path, block_no)
"""

# Lines with the time they begin with, null without a valid one.
TIMED_CTE = r"""
WITH timed AS (
  SELECT *, CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
                 THEN try_cast(substr(line, 1, 23) AS TIMESTAMP) END AS seen_at
  FROM analysis_log_lines WHERE line IS NOT NULL
)
"""

LOG_MESSAGE_PATTERNS_SQL = TIMED_CTE + """
SELECT regexp_replace(substr(line, 25), '[^ ]*[0-9/][^ ]*', '*', 'g') AS pattern, count(*) AS lines,
       count(DISTINCT file_path) AS files, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM timed WHERE seen_at IS NOT NULL GROUP BY pattern
"""

ANALYSIS_CRASH_CAUSES_SQL = SCAN_TEMPLATE.replace(
    "{where}", "WHERE contains(line, '[INFO] rule:') OR starts_with(line, chr(9) || 'at ')"
) + TIMED_CTE.replace("WITH timed", ", timed") + """
, followed AS (
  SELECT file_path, file_name, line_no, line,
         lag(seen_at) OVER in_file AS time_before, lag(line) OVER in_file AS before
  FROM (SELECT DISTINCT * FROM timed) WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
),
crashes AS (
  SELECT file_path, file_name, line_no, substr(before, 25) AS message,
         split_part(substr(line, 5), '(', 1) AS frame
  FROM followed WHERE time_before IS NOT NULL AND starts_with(line, chr(9) || 'at ')
),
running AS (SELECT file_path, line_no, min(rule) AS rule FROM scan WHERE opens OR ib GROUP BY file_path, line_no)
SELECT message, frame, count(*) AS crashes, count(DISTINCT file_name) AS projects,
       coalesce(list(DISTINCT rule ORDER BY rule) FILTER (WHERE rule IS NOT NULL), []) AS rules
FROM crashes LEFT JOIN running USING (file_path, line_no)
GROUP BY message, frame
"""
