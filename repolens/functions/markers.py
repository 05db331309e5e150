"""Case-insensitive marker-name matching with per-character case folding.

A marker such as 'pom.xml' matches an entry path when both have the same
length and every pair of characters is equal, equal after upper-casing, or
equal after lower-casing the upper-cased forms. That relation is what the
JVM's regex engine applies under the CASE_INSENSITIVE and UNICODE_CASE flags,
so an anchored, quoted ``rlike`` pattern decides a match exactly. It also
accepts the dotless i, the dotted capital I and the long s as i, i and s.

Running a regex per row and per marker is wasteful, so matching is split in
two: a cheap fold key narrows the candidates (equality or an equi-join), and
the exact regex confirms them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose case folding lands on an ASCII letter although they are not
# ASCII themselves: dotless i, capital I with dot, long s, Kelvin sign. The
# fold key maps them to the ASCII letter they fold to before lower-casing.
FOLD_TO_ASCII_FROM = "ıİſK"
FOLD_TO_ASCII_TO = "iisk"


def fold_key(col: Column) -> Column:
    """A lower-cased key equal for every case variant of an ASCII marker.

    Two strings that match case-insensitively as described above get equal
    keys whenever the marker is ASCII, so this key is a safe pre-filter or
    join key; the exact regex check must still follow it.
    """
    return F.lower(F.translate(col, FOLD_TO_ASCII_FROM, FOLD_TO_ASCII_TO))


def fold_key_literal(name: str) -> str:
    """The fold key of a marker name, computed in Python for a literal."""
    table = str.maketrans(FOLD_TO_ASCII_FROM, FOLD_TO_ASCII_TO)
    return name.translate(table).lower()


def quote_regex(text: str) -> str:
    """Quote text as a literal for the JVM regex engine (like Pattern.quote)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def ignore_case_pattern(name: str) -> str:
    """Anchored, case-insensitive regex that matches exactly ``name``."""
    return "(?iu)\\A" + quote_regex(name) + "\\z"


def equals_ignore_case(col: Column, name: str) -> Column:
    """True when ``col`` equals the literal ``name`` ignoring case per character.

    The fold-key comparison runs first and is cheap; the regex only runs on
    the rows that pass it.
    """
    return (fold_key(col) == F.lit(fold_key_literal(name))) & col.rlike(
        ignore_case_pattern(name)
    )


def equals_ignore_case_column(col: Column, name_col: Column) -> Column:
    """As :func:`equals_ignore_case`, with the marker name taken from a column.

    Used as the residual condition of a join on :func:`fold_key`, where the
    pattern differs per marker and is compiled per distinct marker.
    """
    quoted = F.concat(
        F.lit("(?iu)\\A\\Q"),
        F.replace(name_col, F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
        F.lit("\\E\\z"),
    )
    return F.regexp_like(col, quoted)
