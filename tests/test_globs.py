"""Globs against a matcher that tries every way to read a path, on random patterns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from repolens.functions.globs import glob_to_regex


def closing(glob: str) -> int | None:
    """Place of the brace that closes the one at the start, if there is one."""
    depth = i = 0
    while i < len(glob):
        skip = set_end(glob[i:])
        depth += {"{": 1, "}": -1}.get(glob[i], 0)
        if not depth:
            return i
        i += skip or 1
    return None


def set_end(glob: str) -> int | None:
    """Length of the well-formed set at the start of a glob."""
    if not glob.startswith("["):
        return None
    start = 2 if glob.startswith("[!") else 1
    end = glob.find("]", start + 1)
    if end < 0 or members(glob[start:end]) is None:
        return None
    return end + 1


def members(body: str) -> set[str] | None:
    found = set()
    while body:
        if len(body) > 2 and body[1] == "-":
            if body[0] > body[2]:
                return None
            found |= {chr(c) for c in range(ord(body[0]), ord(body[2]) + 1)}
            body = body[3:]
        else:
            found.add(body[0])
            body = body[1:]
    return found


def alternatives(body: str) -> list[str]:
    found, i = [""], 0
    while i < len(body):
        step = set_end(body[i:]) or (closing(body[i:]) or 0) * (body[i] == "{") + 1
        if body[i] == "," and step == 1:
            found.append("")
        else:
            found[-1] += body[i : i + step]
        i += step
    return found


def matches(glob: str, path: str) -> bool:
    if not glob:
        return not path
    if glob[0] == "*":
        return matches(glob[1:], path) or bool(path) and path[0] != "/" and matches(glob, path[1:])
    if glob[0] == "?":
        return bool(path) and path[0] != "/" and matches(glob[1:], path[1:])
    if end := set_end(glob):
        negated = glob[1] == "!"
        inside = path[:1] in members(glob[1 + negated : end - 1])
        return bool(path) and path[0] != "/" and inside != negated and matches(glob[end:], path[1:])
    if glob[0] == "{" and (end := closing(glob)):
        return any(matches(choice + glob[end + 1 :], path) for choice in alternatives(glob[1:end]))
    return path[:1] == glob[0] and matches(glob[1:], path[1:])


def test_random_globs(spark):
    draw = random.Random(6)
    pairs = []
    for _ in range(6000):
        glob = "".join(draw.choices("ab-/*?[]!{},", k=draw.randrange(9)))
        # Half of the paths are made from the glob, so that many match.
        path = glob.translate({ord(c): draw.choice(["", "a", "b"]) for c in "*?[]!{},"}) if draw.random() < 0.5 else glob
        pairs.append((glob, path, glob_to_regex(glob)))
    pairs += [(g, p, glob_to_regex(g)) for g, p in [
        ("{a{b}", "{ab"), ("[z-a]", "[z-a]"), ("a&&b[&&a]", "a&&b&"), ("{a,{b,c}d}.txt", "cd.txt"), ("[^a]", "^"), ("é.$", "é.$"),
    ]]
    table = spark.createDataFrame(pairs, "glob string, path string, regex string")
    wrong = [
        (row["glob"], row["path"])
        for row in table.withColumn("found", F.regexp_like("path", F.col("regex"))).collect()
        if row["found"] != matches(row["glob"], row["path"])
    ]
    assert wrong == []
    assert all(matches(glob, path) for glob, path, _ in pairs[-6:])
