"""Listing families and rule covers agree with plain Python on small random rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from repolens.plans.listing_families import listing_families, select_analysis_batch
from repolens.plans.rule_cover import rule_covering_projects
from tests.helpers import LISTING_SCHEMA, bag, listing_frame


def _families(files: dict[str, list]) -> dict[str, str]:
    sets = {path: {line for line in lines if line} for path, lines in files.items()}
    sets = {path: entries for path, entries in sets.items() if entries}
    family = {path: {path} for path in sets}
    for a in sets:
        for b in sets:
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and family[a] is not family[b]:
                family[a] |= family[b]
                for path in family[b]:
                    family[path] = family[a]
    return {path: min(family[path], key=lambda p: (-len(sets[p]), p)) for path in sets}


def _random_listings(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    files = {"/odd/none": [None, ""], "/odd/one": ["README"], "/odd/two": ["README", None, "README"]}
    for origin in range(8):
        size = rng.choice([3, 4, 5, 10, 40])
        entries = ["README", "pom.xml"] + [f"src/{origin}/{i}.cs" for i in range(size)]
        for copy in range(rng.randint(1, 6)):
            kept = [e for e in entries if rng.random() > 0.06]
            kept += [f"new/{origin}-{copy}-{i}.java" for i in range(rng.randint(0, 1 + size // 8))]
            files[f"/crawl-{copy}/repo-{origin}"] = kept
            entries = rng.choice([entries, kept])
    return files


@pytest.mark.parametrize("seed", range(3))
def test_families_equal_comparing_all_pairs(spark, seed):
    files = _random_listings(seed)
    rows = listing_families(listing_frame(spark, files)).collect()
    assert {row.file_path: row.family for row in rows} == _families(files)
    assert all(row.entries == len({e for e in files[row.file_path] if e}) for row in rows)


def test_families_of_no_listings(spark):
    assert listing_families(spark.createDataFrame([], LISTING_SCHEMA)).collect() == []


def test_batch_takes_one_listing_of_a_family_and_k_of_a_language(spark):
    cs = {f"/x/cs{i}": [f"{i}/{j}.cs" for j in range(5)] + ["a.java"] for i in range(4)}
    files = {**cs, "/y/copy": cs["/x/cs0"], "/x/tie": ["t.java", "t.cs"], "/x/java": ["j.java"], "/x/text": ["README"]}
    languages = spark.createDataFrame([(".cs", "csharp"), (".java", "java")], "suffix string, language string")
    candidates = sorted([*cs, "/x/tie"], key=lambda path: hashlib.sha256(path.encode()).hexdigest())
    expected = [("csharp", i + 1, path, 1 if path == "/x/tie" else 5) for i, path in enumerate(candidates[:3])]
    rows = select_analysis_batch(listing_frame(spark, files), languages, k=3).collect()
    assert bag(rows) == bag([*expected, ("java", 1, "/x/java", 1)])


@pytest.mark.parametrize("candidates", [1, 3, 100])
def test_cover_equals_picking_one_by_one(spark, candidates):
    rng = random.Random(7)
    runs = [(f"p{rng.randint(0, 30)}", f"S{int(rng.paretovariate(0.7)) % 25}", 1, rng.randint(0, 2)) for _ in range(200)]
    runs += [runs[0], ("p-empty", "", 1, 4), ("p-none", "S999", 1, 0)]
    left = {}
    for project, rule, _, issues in runs:
        if issues:
            left.setdefault(project, set()).add(rule)
    expected, covered = [], 0
    while any(left.values()):
        best = min(left, key=lambda p: (-len(left[p]), p))
        new = left.pop(best)
        covered += len(new)
        expected.append((len(expected) + 1, best, len(new), covered))
        left = {p: rules - new for p, rules in left.items()}
    frame = spark.createDataFrame(runs, "projectName string, ruleId string, entryPointCount long, issueCount long")
    assert [tuple(row) for row in rule_covering_projects(frame, candidates).orderBy("position").collect()] == expected
