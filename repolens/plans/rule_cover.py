"""A small set of projects on which every rule still raises issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.workspace import Workspace

COVER_SCHEMA = "position int, projectName string, new_rules bigint, covered_rules bigint"

#: Projects that are compared outside Spark at a time, each with at most one entry per rule.
CANDIDATES = 200


def rule_covering_projects(runs: DataFrame, candidates: int = CANDIDATES) -> DataFrame:
    """Projects picked one by one, each adding most rules not covered so far.

    ``runs`` are rows of the rule-run table. A project covers a rule if a run of
    it there found issues. Equal projects are picked by name.

    What a project adds can only shrink. So of the projects that add most, those
    are picked at once that still add more than any project outside this group
    did. Then the covered rules are taken out and the next group is formed. There
    are at most as many picks as rules.
    """
    spark = runs.sparkSession
    work = Workspace(spark)
    covers = work.keep(runs.where("issueCount > 0").select("projectName", "ruleId").distinct(), "covers-0")
    picked, covered = [], 0
    while True:
        gains = covers.groupBy("projectName").agg(F.count(F.lit(1)).alias("gain"))
        top = gains.orderBy(F.desc("gain"), "projectName").limit(candidates + 1).collect()
        if not top:
            return spark.createDataFrame(picked, COVER_SCHEMA)
        outside = top[candidates].gain if len(top) > candidates else 0
        names = spark.createDataFrame([(row.projectName,) for row in top[:candidates]], "projectName string")
        left: dict[str, set[str]] = {}
        for row in covers.join(F.broadcast(names), "projectName").toLocalIterator():
            left.setdefault(row.projectName, set()).add(row.ruleId)
        gone: set[str] = set()
        while left:
            # Python compares strings by code point, as Spark does.
            name = min(left, key=lambda project: (-len(left[project]), project))
            new = left.pop(name)
            if not new or (gone and len(new) <= outside):
                break
            covered += len(new)
            picked.append((len(picked) + 1, name, len(new), covered))
            gone |= new
            left = {project: rules - new for project, rules in left.items()}
        rules = spark.createDataFrame([(rule,) for rule in gone], "ruleId string")
        covers = work.keep(covers.join(F.broadcast(rules), "ruleId", "left_anti"), f"covers-{len(picked)}")
