"""Ready-to-run queries over a table directory.

Every function takes a SparkSession and the directory holding the parquet
tables (``listing_lines.parquet``, ``analysis_log_lines.parquet``, ...) and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import listings as OP
from repolens.plans import crawl_jobs as CJ
from repolens.plans import listing_families as LF
from repolens.plans import listing_jobs as LJ
from repolens.plans import log_jobs as GJ
from repolens.plans import message_jobs as MJ
from repolens.plans import module_jobs, name_index, rule_cover
from repolens.sources.tables import Tables
from repolens.workspace import Workspace


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- listings ------------------------------------------------------------------


def build_system_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.build_system_index(_t(spark, tables_dir).listing_lines)


def marker_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.marker_inverted_index(_t(spark, tables_dir).listing_lines)


def composer_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.composer_repositories(_t(spark, tables_dir).listing_lines)


def extension_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.extension_histogram(_t(spark, tables_dir).listing_lines)


def extension_histogram_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.extension_histogram_text(_t(spark, tables_dir).listing_lines)


def extension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.extension_counts(_t(spark, tables_dir).listing_lines)


def language_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.language_file_counts(t.listing_lines, t.source_files)


def listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.listing_entries(_t(spark, tables_dir).listing_lines)


def entry_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.entry_extensions(_t(spark, tables_dir).listing_lines)


def extension_counts_per_repository(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.extension_counts_per_repository(_t(spark, tables_dir).listing_lines)


def extension_repository_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.extension_repository_spread(_t(spark, tables_dir).listing_lines)


def top_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.top_extensions(_t(spark, tables_dir).listing_lines)


def repository_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.repository_entry_counts(t.listing_lines, t.source_files)


def largest_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.largest_repositories(_t(spark, tables_dir).listing_lines)


def listing_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.listing_line_issues(_t(spark, tables_dir).listing_lines)


def unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.unreadable_files(t.source_files, t.listing_lines, t.analysis_log_lines)


def marker_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.marker_pairs(_t(spark, tables_dir).listing_lines)


def marker_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.marker_index(t.listing_lines, t.marker_files)


def marker_repository_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.marker_repository_counts(t.listing_lines, t.marker_files)


def marker_spelling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.marker_spelling_counts(t.listing_lines, t.marker_files)


def marker_inverted_index_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.marker_inverted_index_all(t.listing_lines, t.marker_files)


def repository_build_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.repository_build_profile(t.listing_lines, t.source_files)


def maven_and_gradle_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.maven_and_gradle_repositories(_t(spark, tables_dir).listing_lines)


def repositories_without_build_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.repositories_without_build_file(t.listing_lines, t.source_files)


def shared_repository_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.shared_repository_names(_t(spark, tables_dir).source_files)


def language_file_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.language_file_counts_by_language(
        t.listing_lines, t.language_extensions, t.source_files
    )


def language_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.language_totals(t.listing_lines, t.language_extensions)


def repository_dominant_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.repository_dominant_language(t.listing_lines, t.language_extensions)


def approx_marker_repository_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.approx_marker_repository_counts(_t(spark, tables_dir).listing_lines)


def approx_extension_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.approx_extension_heavy_hitters(_t(spark, tables_dir).listing_lines)


def approx_distinct_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.approx_distinct_extensions(_t(spark, tables_dir).listing_lines)


def approx_listing_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LJ.approx_listing_size_quantiles(t.listing_lines, t.source_files)


def match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LJ.match_files(_t(spark, tables_dir).source_files)


def module_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return module_jobs.module_source_files(t.listing_lines, t.marker_files, t.language_extensions)


def file_name_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of all file names, written to the shared folder and read back."""
    path = f"{Workspace(spark).root}/file-names"
    name_index.write_file_name_index(_t(spark, tables_dir).listing_lines, path)
    return name_index.read_file_name_index(spark, path)


# --- logs ------------------------------------------------------------------------


def classify_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.classify_log_lines(_t(spark, tables_dir).analysis_log_lines)


def assign_rule_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.assign_rule_blocks(_t(spark, tables_dir).analysis_log_lines)


def rule_log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.rule_log_stats(_t(spark, tables_dir).analysis_log_lines)


def unclosed_rule_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.unclosed_rule_blocks(_t(spark, tables_dir).analysis_log_lines)


def log_number_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.log_number_errors(_t(spark, tables_dir).analysis_log_lines)


def rule_log_stats_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.rule_log_stats_quarantined(_t(spark, tables_dir).analysis_log_lines)


def stray_rule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.stray_rule_lines(_t(spark, tables_dir).analysis_log_lines)


def projects_without_rule_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return GJ.projects_without_rule_runs(t.source_files, t.analysis_log_lines)


def rule_stats_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.rule_stats_by_rule(rule_log_stats(spark, tables_dir))


def rule_stats_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.rule_stats_by_project(rule_log_stats(spark, tables_dir))


def rule_stats_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return GJ.rule_stats_table_append(t.rule_stats_loaded, GJ.rule_log_stats(t.analysis_log_lines))


def rule_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    logs = t.analysis_log_lines
    return GJ.rule_stats_upsert(t.rule_stats_loaded, logs, GJ.rule_log_stats(logs))


def already_loaded_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    logs = t.analysis_log_lines
    return GJ.already_loaded_projects(t.rule_stats_loaded, logs, GJ.rule_log_stats(logs))


def rule_issue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return GJ.rule_issue_changes(t.rule_stats_loaded, GJ.rule_log_stats(t.analysis_log_lines))


def rule_stats_loaded_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.rule_stats_loaded_repeats(_t(spark, tables_dir).rule_stats_loaded)


def approx_issue_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.approx_issue_count_quantiles(rule_log_stats(spark, tables_dir))


def approx_rule_project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.approx_rule_project_counts(rule_log_stats(spark, tables_dir))


def rule_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.rule_run_durations(_t(spark, tables_dir).analysis_log_lines)


def analysis_load_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.analysis_load_by_hour(_t(spark, tables_dir).analysis_log_lines)


def log_files_to_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return GJ.log_files_to_reload(t.analysis_log_lines, t.line_arrivals, t.source_files)


def log_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MJ.log_message_patterns(_t(spark, tables_dir).analysis_log_lines)


def analysis_crash_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MJ.analysis_crash_causes(_t(spark, tables_dir).analysis_log_lines)


def rule_covering_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_cover.rule_covering_projects(rule_log_stats(spark, tables_dir))


# --- listings crawled again --------------------------------------------------------


def listing_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    lines = t.listing_lines.unionByName(t.recrawled_listing_lines)
    return CJ.listing_snapshot_changes(lines, t.source_files)


def build_system_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    lines = t.listing_lines.unionByName(t.recrawled_listing_lines)
    return CJ.build_system_changes(lines, t.source_files, t.marker_files)


def refresh_build_system_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the first listings after the crawls that followed them."""
    t = _t(spark, tables_dir)
    first, again = [
        CJ.index_rows(lines, t.source_files, t.marker_files) for lines in (t.listing_lines, t.recrawled_listing_lines)
    ]
    return CJ.indexed_repositories(CJ.refreshed_index(first, again))


def listing_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LF.listing_families(t.listing_lines.unionByName(t.recrawled_listing_lines))


def select_analysis_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return LF.select_analysis_batch(t.listing_lines.unionByName(t.recrawled_listing_lines), t.language_extensions)


# --- single operators over the tables ---------------------------------------------


def filter_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing entries whose path is composer.json ignoring case per character."""
    entries = OP.listing_entries(_t(spark, tables_dir).listing_lines)
    return OP.filter_by_name(entries, OP.COMPOSER_MARKER)


def filter_by_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing entries whose path ends with '.cs', case-sensitively."""
    entries = OP.listing_entries(_t(spark, tables_dir).listing_lines)
    return OP.filter_by_suffix(entries, LJ.CSHARP_SUFFIX)


def tag_by_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing entries routed to 'pom' or 'gradle', one row per hit."""
    entries = OP.listing_entries(_t(spark, tables_dir).listing_lines)
    return OP.tag_by_marker(entries, OP.MAVEN_GRADLE_MARKERS)


def count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing file, its '.cs' entries, zero included."""
    lines = _t(spark, tables_dir).listing_lines
    return LJ.matching_counts_per_file(lines, LJ.CSHARP_SUFFIX)


def summarize_rule_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule run of the logs, closed or still open at the end of its file."""
    return GJ.rule_runs(_t(spark, tables_dir).analysis_log_lines)
