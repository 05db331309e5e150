"""Column expressions over listing lines: entry paths and file extensions.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it runs JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate the tokens of a listing
# line: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Everything up to and including the last whitespace character. DOTALL so that
# '.' also crosses embedded line feeds and carriage returns.
_UP_TO_LAST_WHITESPACE = r"(?s)^.*" + ASCII_WHITESPACE_CLASS


def entry_path(line: Column) -> Column:
    """The last whitespace-separated token of a listing line.

    Blank lines and lines ending in whitespace give the empty string; a null
    line gives null. The token is never trimmed or case-changed.
    """
    return F.regexp_replace(line, _UP_TO_LAST_WHITESPACE, "")


def extension(path: Column) -> Column:
    """Text after the last '.' of a path, or null when there is none.

    An extension exists when the path has a '.' at any position but the first,
    so '.gitignore' and 'Makefile' give null while 'notes.' gives ''. The text
    keeps its case and may contain '/', as in 'v1.2/LICENSE' -> '2/LICENSE'.
    """
    return F.when(F.locate(".", path, 2) > 0, F.substring_index(path, ".", -1))


def key_value_line(key: Column, value: Column) -> Column:
    """Render a pair as the text line 'key: value'."""
    return F.concat(key, F.lit(": "), value.cast("string"))


def list_text(values: Column) -> Column:
    """Render an array of strings as '[a, b, c]'."""
    return F.concat(F.lit("["), F.array_join(values, ", "), F.lit("]"))
