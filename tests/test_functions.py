"""Column functions against plain Python models on random strings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from repolens.functions.markers import equals_ignore_case
from repolens.functions.text import entry_path, extension

WHITESPACE = " \t\n\x0b\x0c\r"
# Letters that fold onto ASCII ignoring case: dotless i, dotted capital I,
# long s, Kelvin sign; plus a non-folding letter and a non-breaking space.
ALPHABET = list("ab.cPOMXLmx/-_") + list(WHITESPACE) + ["ı", "İ", "ſ", "K", "é", " "]
# Per-character case classes of the characters above, for marker matching.
FOLD = {"ı": "i", "İ": "i", "ſ": "s", "K": "k"}


def model_entry(line: str) -> str:
    last = -1
    for i, ch in enumerate(line):
        if ch in WHITESPACE:
            last = i
    return line[last + 1 :]


def model_extension(path: str):
    dot = path.rfind(".")
    return path[dot + 1 :] if dot > 0 else None


def model_equals_ignore_case(text: str, name: str) -> bool:
    def fold(ch: str) -> str:
        return FOLD.get(ch, ch.lower() if ch.isascii() else ch)

    return len(text) == len(name) and all(fold(a) == fold(b) for a, b in zip(text, name))


def _random_lines(seed: int, n: int = 3000) -> list[str]:
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        size = rng.randint(0, 14)
        lines.append("".join(rng.choice(ALPHABET) for _ in range(size)))
    # Near-miss and look-alike spellings of a marker.
    lines += ["pom.xml", "POM.XML", "pİm.xml", "pom.xm", " pom.xml", "pom.xml\x0b", "x\x0bPom.Xml"]
    return lines


def test_entry_path_and_extension_match_the_model(spark):
    lines = _random_lines(1)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select("line", entry_path(F.col("line")).alias("e")).select(
        "line", "e", extension(F.col("e")).alias("x")
    ).collect()
    for row in got:
        assert row.e == model_entry(row.line), repr(row.line)
        assert row.x == model_extension(row.e), repr(row.line)


def test_marker_match_matches_the_model(spark):
    entries = [model_entry(x) for x in _random_lines(2)] + ["pom.xml", "PıM.XML".replace("ı", "o"), "pom.xmlK"]
    names = ["pom.xml", "build.gradle", "ks.i"]
    df = spark.createDataFrame([(x,) for x in entries], "e string")
    got = df.select("e", *[equals_ignore_case(F.col("e"), n).alias(f"m{i}") for i, n in enumerate(names)]).collect()
    for row in got:
        for i, name in enumerate(names):
            assert row[f"m{i}"] == model_equals_ignore_case(row.e, name), (repr(row.e), name)


def test_look_alikes_fold_onto_ascii_letters(spark):
    df = spark.createDataFrame([("Ks.ı",), ("KS.I",), ("ſ",)], "e string")
    got = [r[0] for r in df.select(equals_ignore_case(F.col("e"), "ks.i")).collect()]
    assert got == [True, True, False]
