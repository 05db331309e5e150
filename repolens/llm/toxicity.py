"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Words are reduced to their first letters, so that inflected forms share their
counts; scripts written without spaces count letter by letter. Both models are bigram models with absolute discounting. As Kneser and
Ney count different contexts instead of occurrences, these count different
texts. A stem's probability after another backs off to that of the stem, and
that to its share in all documents, which both classes have in common: what is
rare in the labelled texts speaks for neither class. A text's score comes from
the difference of its two log-likelihoods, divided by its length.

The labelled texts that the models learn from are a sample of at most
``SAMPLE`` of each class; the shared counts cover every document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.decontamination import words_of
from repolens.workspace import Workspace

STEM_LETTERS = 4
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
PARTS = re.compile(f"[{UNSPACED}]|[^{UNSPACED}]+")
DISCOUNT = 0.75
SAMPLE = 6_000
#: One in so many texts of the sample sets the scale of scores and is not counted.
CALIBRATION = 4
#: Texts of each class that it takes to set that scale; with fewer no text is called toxic.
LEAST_CALIBRATION = 5
#: Texts that an expression must occur in to have a probability of its own.
LEAST_TEXTS = 5
#: Standard errors by which the models must differ on an expression to count.
CERTAINTY = 4.0

Unit = tuple[bytes, bytes]


def stems_of(text: str | None) -> list[bytes]:
    """The first letters of each word, and each letter of scripts without spaces, as UTF-8."""
    stems = []
    for word in words_of(text):
        if word.isascii():
            stems.append(word[:STEM_LETTERS])
        else:
            parts = PARTS.findall(word.decode("utf-8"))
            stems += [part[:STEM_LETTERS].encode("utf-8") for part in parts]
    return stems


def units_of(text: str | None) -> set[Unit]:
    """The different stems (after an empty one) and pairs of neighbours of a text."""
    stems = stems_of(text)
    return set(zip(stems, stems[1:], strict=False)).union((b"", stem) for stem in stems)


def log_ratios(
    counts: dict[Unit, tuple[int, int]], shared: dict[bytes, int]
) -> dict[Unit, float]:
    """Log-likelihood of each unit under the toxic less that under the ordinary model.

    ``counts`` has the toxic and ordinary texts with a unit and ``shared`` the
    documents with a stem. A difference shrinks
    to 0 as it nears ``CERTAINTY`` standard errors; units without one are left out.
    """
    everywhere = max(sum(shared.values()), 1)
    single = {unit[1]: n for unit, n in counts.items() if not unit[0]}
    totals = [max(sum(n[c] for n in single.values()), 1) for c in (0, 1)]
    backoff = DISCOUNT * 2 * len(single) / sum(totals)

    def certain(toxic: float, ordinary: float, n: tuple[int, int], of: list[int]) -> float:
        error = math.sqrt((n[0] + n[1]) / of[0] / of[1])
        apart = abs(n[0] / of[0] - n[1] / of[1]) / error
        return math.log(toxic / ordinary) * max(0.0, 1 - (CERTAINTY / max(apart, 1e-9)) ** 2)

    chance = {
        stem: [
            max(n[c] - DISCOUNT, 0) / totals[c] + backoff * max(shared.get(stem, 0), 1) / everywhere
            for c in (0, 1)
        ]
        for stem, n in single.items()
    }
    ratios = {(b"", stem): certain(*chance[stem], n, totals) for stem, n in single.items()}
    for (first, second), n in counts.items():
        above = single.get(first)
        if first and above and second in chance and min(above) > 0:
            weight = min(1.0, DISCOUNT * 2 / min(n[0] + n[1], sum(above)))
            after = [max(n[c] - DISCOUNT, 0) / above[c] + weight * chance[second][c] for c in (0, 1)]
            ratios[first, second] = certain(*after, n, above)
    return {unit: ratio for unit, ratio in ratios.items() if ratio}


def features(text: str | None, ratios: dict[Unit, float]) -> list[float]:
    """Mean difference of the log-likelihoods per word, the log length, and their product."""
    stems = stems_of(text)
    if not stems:
        return [0.0, 0.0, 0.0]
    alone = [ratios.get((b"", stem), 0.0) for stem in stems]
    paired = map(ratios.get, zip(stems, stems[1:], strict=False), alone[1:])
    mean = (alone[0] + sum(paired)) / len(stems)
    length = math.log1p(len(stems))
    return [mean, length, mean * length]


def logistic(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Intercept and slopes of a lightly regularised logistic regression."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    slopes = np.zeros(rows.shape[1])
    penalty = np.diag([1e-3] + [1e-2] * (rows.shape[1] - 1))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ slopes, -30, 30)))
        slope = rows.T @ (weights * (chance - labels)) + penalty @ slopes
        curve = (rows * (weights * chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        slopes -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return slopes


def _sum_units(texts: Iterable[tuple[str, int]]) -> pd.DataFrame:
    counts: dict[Unit, list[int]] = {}
    for text, toxic in texts:
        for unit in units_of(text):
            counts.setdefault(unit, [0, 0])[0 if toxic else 1] += 1
    rows = [(*unit, *n) for unit, n in counts.items()]
    return pd.DataFrame(rows, columns=["first", "second", "toxic", "ordinary"])


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1: how likely a text is labelled toxic.

    ``labelled`` has doc_id and toxic (0 or 1) of the documents to learn from;
    rows with a null are ignored. Only texts are scored: texts that are null or
    without words get the score of one that says nothing for either class. If
    a class has too few labelled texts to learn from, about ``LEAST_CALIBRATION``
    times ``CALIBRATION``, all scores are 0. A column of ``docs`` named
    toxicity is replaced.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    labelled = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    own = [c for c in docs.columns if c != "toxicity"]
    if not sizes.get(0) or not sizes.get(1):
        return docs.select(*own, F.lit(0.0).alias("toxicity"))
    order = F.xxhash64("doc_id")
    chosen = [
        labelled.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(SAMPLE) for c in (0, 1)
    ]
    # At most twice SAMPLE ids, so they can go to every task.
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    sample = work.keep(
        docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id"), "sample"
    )
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION)) == 0

    def count(batches):
        for batch in batches:
            yield _sum_units(zip(batch["text"], batch["toxic"], strict=True))

    counting = sample.where(~held)
    units = (
        counting.mapInPandas(count, "first binary, second binary, toxic int, ordinary int")
        .groupBy("first", "second")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .where(F.col("toxic") + F.col("ordinary") >= LEAST_TEXTS)
        .toPandas()
    )
    keys = zip(map(bytes, units["first"]), map(bytes, units["second"]), strict=True)
    numbers = zip(units["toxic"].tolist(), units["ordinary"].tolist(), strict=True)
    counts = dict(zip(keys, numbers, strict=True))
    known = spark.sparkContext.broadcast({second for first, second in counts if not first})

    def share(batches):
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(known.value.intersection(stems_of(text)))
        yield pd.DataFrame({"stem": list(found), "n": list(found.values())})

    everywhere = docs.select("text").mapInPandas(share, "stem binary, n long")
    shared = {
        bytes(row["stem"]): row["n"]
        for row in everywhere.groupBy("stem").agg(F.sum("n").alias("n")).collect()
    }
    ratios = log_ratios(counts, shared)

    counted = spark.sparkContext.broadcast(ratios)

    def describe(batches):
        for batch in batches:
            rows = np.array([features(text, counted.value) for text in batch["text"]]).reshape(-1, 3)
            yield pd.DataFrame(rows, columns=["mean", "length", "both"]).assign(toxic=batch["toxic"].values)

    # Three numbers for each text, however long it is.
    apart = sample.where(held).mapInPandas(describe, "mean double, length double, both double, toxic int").toPandas()
    labels = apart["toxic"].to_numpy()
    drawn = np.bincount(labels, minlength=2)
    if min(drawn) < LEAST_CALIBRATION:
        return docs.select(*own, F.lit(0.0).alias("toxicity"))
    weights = np.array([sizes[c] / drawn[c] for c in (0, 1)])
    weights = weights[labels] * len(labels) / sum(sizes.values())
    slopes = logistic(apart[["mean", "length", "both"]].to_numpy(), labels, weights)

    def score(batches):
        for batch in batches:
            rows = np.array([features(text, counted.value) for text in batch["text"]]).reshape(-1, 3)
            logit = np.clip(slopes[0] + rows @ slopes[1:], -500, 500)
            yield batch.assign(toxicity=1 / (1 + np.exp(-logit)))

    return docs.select(*own, F.lit(0.0).alias("toxicity")).mapInPandas(
        score, docs.select(*own, F.lit(0.0).alias("toxicity")).schema
    )


def without_toxic(docs: DataFrame, labelled: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``limit``."""
    return toxicity(docs, labelled).where(F.col("toxicity") < limit).select(docs.columns)
