"""Reference SQL (DuckDB dialect) for the listing jobs.

Each constant states, over views named like the tables, what the job of the
same name in :mod:`repolens.plans.listing_jobs` returns. The test suite runs
both and compares the results as bags of rows.
"""

from __future__ import annotations

# Dotless i, capital I with dot, long s and Kelvin sign: the non-ASCII
# characters that match an ASCII letter ignoring case (as i, i, s, k).
FOLD_FROM = "\u0131\u0130\u017f\u212a"

# Listing lines as entries: the last token after ASCII whitespace, per line.
ENTRIES_CTE = r"""
WITH entries AS (
  SELECT file_path, file_name AS repository_id, line_no,
         regexp_extract(line, '[^ \t\n\x0B\f\r]*$') AS entry_path
  FROM listing_lines WHERE line IS NOT NULL
),
extensions AS (
  SELECT file_path, repository_id, line_no, entry_path,
         regexp_extract(entry_path, '[^.]*$') AS extension
  FROM entries WHERE strpos(substr(entry_path, 2), '.') > 0
),
folded AS (
  SELECT *, lower(translate(entry_path, '{fold_from}', 'iisk')) AS fold FROM entries
)
""".replace("{fold_from}", FOLD_FROM)

LISTING_ENTRIES_SQL = ENTRIES_CTE + "SELECT file_path, repository_id, line_no, entry_path FROM entries"

ENTRY_EXTENSIONS_SQL = ENTRIES_CTE + "SELECT file_path, line_no, entry_path, extension FROM extensions"

EXTENSION_COUNTS_SQL = ENTRIES_CTE + """
SELECT extension, count(*) AS file_count FROM extensions GROUP BY extension
"""

EXTENSION_HISTOGRAM_SQL = ENTRIES_CTE + """
SELECT extension, count(*) AS file_count FROM extensions GROUP BY extension
HAVING count(*) >= 1000
"""

EXTENSION_HISTOGRAM_TEXT_SQL = ENTRIES_CTE + """
SELECT extension || ': ' || CAST(count(*) AS VARCHAR) AS line FROM extensions
GROUP BY extension HAVING count(*) >= 1000
"""

EXTENSION_COUNTS_PER_REPOSITORY_SQL = ENTRIES_CTE + """
SELECT repository_id, extension, count(*) AS file_count FROM extensions
GROUP BY repository_id, extension
"""

EXTENSION_REPOSITORY_SPREAD_SQL = ENTRIES_CTE + """
SELECT extension, count(*) AS file_count, count(DISTINCT repository_id) AS repositories
FROM extensions GROUP BY extension
"""

TOP_EXTENSIONS_SQL = ENTRIES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY file_count DESC, extension) AS INTEGER) AS rank,
       extension, file_count
FROM (SELECT extension, count(*) AS file_count FROM extensions GROUP BY extension)
ORDER BY rank LIMIT 20
"""

BUILD_SYSTEM_INDEX_SQL = ENTRIES_CTE + """
SELECT DISTINCT CASE fold WHEN 'pom.xml' THEN 'pom' ELSE 'gradle' END AS tag, repository_id
FROM folded WHERE fold IN ('pom.xml', 'build.gradle')
"""

COMPOSER_REPOSITORIES_SQL = ENTRIES_CTE + """
SELECT DISTINCT repository_id FROM folded WHERE fold = 'composer.json'
"""

MARKER_PAIRS_SQL = ENTRIES_CTE + """
SELECT DISTINCT entry_path, repository_id FROM folded WHERE fold = 'pom.xml'
"""

MARKER_INVERTED_INDEX_SQL = ENTRIES_CTE + """
SELECT entry_path, list(DISTINCT repository_id ORDER BY repository_id) AS repository_ids
FROM folded WHERE fold = 'pom.xml' GROUP BY entry_path
"""

MARKER_HITS_CTE = """,
hits AS (
  SELECT m.marker, m.tag, f.entry_path, f.repository_id
  FROM folded f JOIN marker_files m ON f.fold = lower(m.marker)
)
"""

MARKER_INDEX_SQL = ENTRIES_CTE + MARKER_HITS_CTE + """
SELECT DISTINCT tag, repository_id FROM hits
"""

MARKER_REPOSITORY_COUNTS_SQL = ENTRIES_CTE + MARKER_HITS_CTE + """
SELECT t.tag, count(DISTINCT h.repository_id) AS repositories
FROM (SELECT DISTINCT tag FROM marker_files) t LEFT JOIN hits h ON h.tag = t.tag
GROUP BY t.tag
"""

MARKER_SPELLING_COUNTS_SQL = ENTRIES_CTE + MARKER_HITS_CTE + """
SELECT marker, entry_path, count(DISTINCT repository_id) AS repositories, count(*) AS rows
FROM hits GROUP BY marker, entry_path
"""

MARKER_INVERTED_INDEX_ALL_SQL = ENTRIES_CTE + MARKER_HITS_CTE + """
SELECT marker, entry_path, list(DISTINCT repository_id ORDER BY repository_id) AS repository_ids
FROM hits GROUP BY marker, entry_path
"""

REPOSITORY_BUILD_PROFILE_SQL = ENTRIES_CTE + """
SELECT r.repository_id,
       coalesce(bool_or(f.fold = 'pom.xml'), false) AS has_pom,
       coalesce(bool_or(f.fold = 'build.gradle'), false) AS has_gradle,
       coalesce(bool_or(f.fold = 'composer.json'), false) AS has_composer
FROM (SELECT DISTINCT file_name AS repository_id FROM source_files WHERE kind = 'listing') r
LEFT JOIN folded f ON f.repository_id = r.repository_id
GROUP BY r.repository_id
"""

MAVEN_AND_GRADLE_REPOSITORIES_SQL = ENTRIES_CTE + """
SELECT repository_id FROM folded GROUP BY repository_id
HAVING bool_or(fold = 'pom.xml') AND bool_or(fold = 'build.gradle')
"""

REPOSITORIES_WITHOUT_BUILD_FILE_SQL = ENTRIES_CTE + """
SELECT DISTINCT file_name AS repository_id FROM source_files
WHERE kind = 'listing' AND file_name NOT IN (
  SELECT repository_id FROM folded WHERE fold IN ('pom.xml', 'build.gradle', 'composer.json'))
"""

LANGUAGES_CTE = """,
langs AS (
  SELECT e.file_path, e.repository_id, x.language
  FROM entries e JOIN language_extensions x ON ends_with(e.entry_path, x.suffix)
)
"""

LANGUAGE_FILE_COUNTS_SQL = ENTRIES_CTE + """
SELECT file_path, repository_id, count(*) AS file_count FROM entries
WHERE ends_with(entry_path, '.cs')
  AND file_path NOT IN (SELECT file_path FROM source_files WHERE read_error IS NOT NULL)
GROUP BY file_path, repository_id
"""

LANGUAGE_FILE_COUNTS_BY_LANGUAGE_SQL = ENTRIES_CTE + LANGUAGES_CTE + """
SELECT file_path, repository_id, language, count(*) AS file_count FROM langs
WHERE file_path NOT IN (SELECT file_path FROM source_files WHERE read_error IS NOT NULL)
GROUP BY file_path, repository_id, language
"""

LANGUAGE_TOTALS_SQL = ENTRIES_CTE + LANGUAGES_CTE + """
SELECT l.language, count(g.language) AS files, count(DISTINCT g.repository_id) AS repositories
FROM (SELECT DISTINCT language FROM language_extensions) l
LEFT JOIN langs g ON g.language = l.language
GROUP BY l.language
"""

REPOSITORY_DOMINANT_LANGUAGE_SQL = ENTRIES_CTE + LANGUAGES_CTE + """
SELECT repository_id, language, file_count, total_files FROM (
  SELECT repository_id, language, file_count,
         sum(file_count) OVER (PARTITION BY repository_id) AS total_files,
         row_number() OVER (PARTITION BY repository_id ORDER BY file_count DESC, language) AS rn
  FROM (SELECT repository_id, language, count(*) AS file_count FROM langs
        GROUP BY repository_id, language))
WHERE rn = 1
"""

REPOSITORY_ENTRY_COUNTS_SQL = ENTRIES_CTE + r"""
SELECT s.file_path, s.file_name AS repository_id,
       coalesce(c.lines, 0) AS lines, coalesce(c.entries, 0) AS entries
FROM source_files s LEFT JOIN (
  SELECT file_path, count(*) AS lines,
         count_if(line IS NOT NULL
                  AND regexp_extract(line, '[^ \t\n\x0B\f\r]*$') <> '') AS entries
  FROM listing_lines GROUP BY file_path) c ON c.file_path = s.file_path
WHERE s.kind = 'listing'
"""

LARGEST_REPOSITORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, file_path) AS INTEGER) AS rank,
       file_path, file_name AS repository_id, lines,
       lines / (SELECT count(*) FROM listing_lines) AS share
FROM (SELECT file_path, file_name, count(*) AS lines FROM listing_lines
      GROUP BY file_path, file_name)
ORDER BY rank LIMIT 10
"""

LISTING_LINE_ISSUES_SQL = r"""
SELECT file_path,
       sum(CASE WHEN line IS NULL THEN copies ELSE 0 END) AS null_lines,
       sum(CASE WHEN line IS NOT NULL
                 AND regexp_extract(line, '[^ \t\n\x0B\f\r]*$') = '' THEN copies ELSE 0 END)
         AS empty_entries,
       sum(copies - 1) AS repeated_rows
FROM (SELECT file_path, file_name, line_no, line, count(*) AS copies FROM listing_lines
      GROUP BY ALL)
GROUP BY file_path
HAVING null_lines > 0 OR empty_entries > 0 OR repeated_rows > 0
"""

UNREADABLE_FILES_SQL = """
SELECT s.file_path, s.kind, s.codec, s.read_error, coalesce(c.n, 0) AS lines_read
FROM source_files s LEFT JOIN (
  SELECT file_path, 'listing' AS kind, count(*) AS n FROM listing_lines GROUP BY file_path
  UNION ALL
  SELECT file_path, 'log' AS kind, count(*) AS n FROM analysis_log_lines GROUP BY file_path
) c ON c.file_path = s.file_path AND c.kind = s.kind
WHERE s.read_error IS NOT NULL
"""

SHARED_REPOSITORY_NAMES_SQL = """
SELECT kind, file_name, count(DISTINCT file_path) AS paths,
       list(DISTINCT file_path ORDER BY file_path) AS file_paths
FROM source_files GROUP BY kind, file_name HAVING count(DISTINCT file_path) >= 2
"""

MATCH_FILES_SQL = """
SELECT file_path, file_name, size_bytes FROM source_files
WHERE regexp_full_match(file_path, '/data/listings/[^/]*/[^/]*')
"""

FILTER_BY_NAME_SQL = ENTRIES_CTE + """
SELECT file_path, repository_id, line_no, entry_path FROM folded WHERE fold = 'composer.json'
"""

FILTER_BY_SUFFIX_SQL = ENTRIES_CTE + """
SELECT file_path, repository_id, line_no, entry_path FROM entries WHERE ends_with(entry_path, '.cs')
"""

TAG_BY_MARKER_SQL = ENTRIES_CTE + """
SELECT file_path, repository_id, line_no, entry_path,
       CASE fold WHEN 'pom.xml' THEN 'pom' ELSE 'gradle' END AS tag
FROM folded WHERE fold IN ('pom.xml', 'build.gradle')
"""

COUNT_PER_FILE_SQL = r"""
SELECT file_path, file_name AS repository_id,
       count_if(ends_with(regexp_extract(line, '[^ \t\n\x0B\f\r]*$'), '.cs')) AS file_count
FROM listing_lines GROUP BY file_path, file_name
"""

FILE_NAME_SEARCH_INDEX_SQL = ENTRIES_CTE + """
, named AS (
  SELECT DISTINCT regexp_extract(entry_path, '[^/]*$') AS name, repository_id FROM entries
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY repository_id) - 1 AS place,
         count(*) OVER (PARTITION BY name) AS repositories
  FROM named WHERE name <> ''
)
SELECT name, place // 64 + 1 AS block_no, list(repository_id ORDER BY repository_id) AS repository_ids, repositories
FROM placed GROUP BY name, place // 64, repositories
"""

MODULE_SOURCE_FILES_SQL = ENTRIES_CTE + r"""
, paths AS (
  SELECT DISTINCT file_path, regexp_replace(entry_path, '^\./', '') AS path FROM entries
),
placed AS (
  SELECT file_path, path, regexp_extract(path, '[^/]*$') AS name,
         regexp_replace(path, '(^|/)[^/]*$', '') AS folder
  FROM paths
),
modules AS (
  SELECT DISTINCT file_path, folder AS module FROM placed
  WHERE lower(translate(name, '{fold_from}', 'iisk')) IN (SELECT lower(marker) FROM marker_files)
),
sources AS (
  SELECT file_path, path, folder FROM placed
  WHERE EXISTS (SELECT 1 FROM language_extensions WHERE ends_with(path, suffix))
),
owned AS (
  SELECT s.file_path, path, max_by(module, length(module)) AS module
  FROM sources s JOIN modules m ON s.file_path = m.file_path
    AND (module = '' OR folder = module OR starts_with(folder, module || '/'))
  GROUP BY s.file_path, path
)
SELECT m.file_path, m.module, count(path) AS source_files
FROM modules m LEFT JOIN owned o ON m.file_path = o.file_path AND m.module = o.module
GROUP BY m.file_path, m.module
""".replace("{fold_from}", FOLD_FROM)
