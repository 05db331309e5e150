"""Path globs as regular expressions.

``*`` stands for any characters but ``/`` and ``?`` for one of them, ``[abc]``,
``[a-c]`` and ``[!abc]`` for one character of a set or outside of it, and
``{a,b}`` for either alternative, which may hold globs again. A bracket without
its counterpart, an empty set and a set with a backward range are plain text, as
is everything else.
"""

from __future__ import annotations

import re


def _set_at(glob: str, at: int) -> tuple[str, int] | None:
    """The regular expression of a set that opens at ``at``, and the place behind it."""
    negated = glob.startswith("!", at + 1)
    start = at + 1 + negated
    # A closing bracket that comes first is a member.
    end = glob.find("]", start + 1)
    if end < 0:
        return None
    members, i = [], start
    while i < end:
        if i + 2 < end and glob[i + 1] == "-":
            if glob[i] > glob[i + 2]:
                return None
            members.append(f"{re.escape(glob[i])}-{re.escape(glob[i + 2])}")
            i += 3
        else:
            # Java joins sets at "&&", so "&" is escaped as well.
            members.append("\\&" if glob[i] == "&" else re.escape(glob[i]))
            i += 1
    body = "".join(members)
    return (f"[^/{body}]" if negated else f"(?!/)[{body}]"), end + 1


def glob_to_regex(glob: str) -> str:
    """An expression that matches the whole of each path that ``glob`` stands for."""
    parts: list[str] = []
    braces: list[int] = []
    commas: list[list[int]] = []
    i = 0
    while i < len(glob):
        found = _set_at(glob, i) if glob[i] == "[" else None
        if found:
            part, i = found
            parts.append(part)
            continue
        if glob[i] == "{":
            braces.append(len(parts))
            commas.append([])
        elif glob[i] == "," and braces:
            commas[-1].append(len(parts))
        elif glob[i] == "}" and braces:
            parts[braces.pop()] = "(?:"
            for comma in commas.pop():
                parts[comma] = "|"
            parts.append(")")
            i += 1
            continue
        parts.append({"*": "[^/]*", "?": "[^/]"}.get(glob[i]) or re.escape(glob[i]))
        i += 1
    return "\\A" + "".join(parts) + "\\z"
