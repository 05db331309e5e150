"""Column expressions that recognise rule-run lines in analysis logs.

Three case-sensitive patterns, each searched anywhere in the line:

* BEGIN opens a rule run and carries the rule id and its entry-point count;
* ISSUES reports the number of issues found so far by a run;
* DONE closes a run (a plain substring test after the prefix, so
  'abandoned' closes one too).

``\\w`` is ASCII-only on the JVM, matching ``[A-Za-z0-9_]``. Captured numbers
stay text here; they are parsed only where the run parser consumes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three rule-run line patterns: run start, issue count, run end.
BEGIN_PATTERN = r"\[INFO] rule: (\w*), entrypoints: (\d*)"
ISSUES_PATTERN = r"\[INFO] rule: (\w*), issues: (\d*)"
DONE_PATTERN = r"\[INFO] rule:.*done"

# A literal every rule-run line contains; lines without it match nothing, so
# it is a cheap filter to apply before any ordering or shuffle.
RULE_LINE_MARKER = "[INFO] rule:"

# Characters of the UTC time that starts a log line, and its form.
TIME_LENGTH = 23
TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"

# Largest value a consumed number may take; larger ones are load errors.
MAX_RULE_NUMBER = 2147483647


def _matches(line: Column, pattern: str) -> Column:
    # The literal test is cheap and short-circuits the regex on other lines.
    hit = line.contains(RULE_LINE_MARKER) & line.rlike(pattern)
    return F.coalesce(hit, F.lit(False))


def is_begin(line: Column) -> Column:
    return _matches(line, BEGIN_PATTERN)


def is_issues(line: Column) -> Column:
    return _matches(line, ISSUES_PATTERN)


def is_done(line: Column) -> Column:
    return _matches(line, DONE_PATTERN)


def begin_rule_id(line: Column) -> Column:
    return F.when(is_begin(line), F.regexp_extract(line, BEGIN_PATTERN, 1))


def begin_number(line: Column) -> Column:
    return F.when(is_begin(line), F.regexp_extract(line, BEGIN_PATTERN, 2))


def issues_rule_id(line: Column) -> Column:
    return F.when(is_issues(line), F.regexp_extract(line, ISSUES_PATTERN, 1))


def issues_number(line: Column) -> Column:
    return F.when(is_issues(line), F.regexp_extract(line, ISSUES_PATTERN, 2))


def line_time(line: Column) -> Column:
    """The time that starts a line such as '2026-11-03T08:15:00.250 ...', read as UTC.

    Null where there is none or it is no real time, such as February 30.
    """
    text = F.concat(F.left(line, F.lit(TIME_LENGTH)), F.lit("Z"))
    return F.when(line.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def is_bad_number(number_text: Column) -> Column:
    """True for captured digit text that cannot be read as a 32-bit count.

    The text is empty, or its value exceeds 2147483647. Leading zeros are
    fine. The comparison runs on the digits themselves, so it never fails.
    """
    digits = F.regexp_replace(number_text, "^0+(?=.)", "")
    too_long = F.length(digits) > F.lit(len(str(MAX_RULE_NUMBER)))
    same_length_larger = (F.length(digits) == F.lit(len(str(MAX_RULE_NUMBER)))) & (
        digits > F.lit(str(MAX_RULE_NUMBER))
    )
    return (number_text == F.lit("")) | too_long | same_length_larger
