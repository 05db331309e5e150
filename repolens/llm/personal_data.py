"""Personal data in texts: sure patterns, and candidates judged by weak labels.

Four patterns report e-mail, IP, card and phone numbers as they are usually
written. Other spellings (phone numbers without a country code, addresses with
"at" and "dot") are candidates on which three labelers vote: the shape, a
gazetteer and the words before. How far each labeler can be trusted is
estimated from how they agree, by expectation maximisation, and a classifier
trained on the outcome decides about each candidate.

All work on texts is done by Spark's own functions. Only the number of
candidates with each combination of votes and features comes to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.workspace import Workspace

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# A run may begin where the match before ended, else only at the run's start:
# from within it nothing more can match, and long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9A-Za-z+.(-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,4}){2,4}(?![0-9A-Za-z-])"
SPOKEN_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}+"
    r"(?:\x20?(?:\(dot\)|\[dot\]|\x20dot\x20|\.)\x20?[A-Za-z0-9-]{1,63}+){1,4}"
)
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
CONTACT_WORDS = r"(?i)(?:phone|tel|call|mobile|fax|dial|mail|contact|write|reach)[^\n]{0,12}\z"
NUMBER_WORDS = r"(?i)(?:order|invoice|isbn|version|page|serial|total|id|no\.?|on|from)[^\n]{0,4}\z"
CONTEXT_CHARS = 24


def found(text: Column, pattern: str, kind: str) -> Column:
    """All matches as an array of (kind, start, end, match), in code points."""
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,match:string>>)")
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(before.alias("before"), match.alias("match")),
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"])
        more = F.when(piece["match"].isNotNull(), F.concat(done["spans"], F.array(span)))
        return F.struct(
            F.coalesce(end, start).alias("at"), F.coalesce(more, done["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    spans = F.aggregate(pieces, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a match have a valid check digit."""
    figures = F.reverse(F.split(digits(match), ""))

    def weighed(figure: Column, at: Column) -> Column:
        doubled = figure.cast("int") * (1 + at % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(figures, weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def sure_spans(text: Column) -> Column:
    """Spans of the four patterns whose matches pass their checks."""

    def kept(pattern: str, kind: str, passes: Callable[[Column], Column]) -> Column:
        return F.filter(found(text, pattern, kind), lambda s: passes(s["match"]))

    count = lambda match: F.length(digits(match))
    return F.concat(
        found(text, EMAIL, "email"),
        kept(IP, "ip", lambda m: m.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z")),
        kept(CARD, "card", lambda m: F.when(count(m).between(14, 19), passes_luhn(m)).otherwise(False)),
        kept(PHONE, "phone", lambda m: count(m).between(10, 15)),
    )


def with_votes(text: Column, span: Column) -> Column:
    """A candidate with what each labeler says: 1 for, -1 against, 0 nothing."""
    before = F.substring(
        text,
        F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
        F.least(span["start"], F.lit(CONTEXT_CHARS)),
    )
    mail = span["kind"] == "email"
    count = F.length(digits(span["match"]))
    regular = F.when(mail, span["match"].rlike(r"[\[(]at[\])]")).otherwise(
        span["match"].rlike(r"\A\(?0?[0-9]{3}\)?[\x20./-][0-9]{3}[\x20./-][0-9]{4}\z")
    )
    shape = F.when(regular, 1).when(~mail & ~count.between(9, 13), -1).otherwise(0)
    ending = F.lower(F.regexp_extract(span["match"], r"([A-Za-z0-9-]+)\z", 1))
    listed = F.when(mail, F.when(ending.isin(*DOMAINS), 1).otherwise(-1)).otherwise(
        F.when(span["match"].rlike(r"\A\(?(?:0[1-9]|8(?:00|88|77|66|55|44|33)|555)"), 1).otherwise(0)
    )
    context = F.when(before.rlike(CONTACT_WORDS), 1).when(before.rlike(NUMBER_WORDS), -1).otherwise(0)
    return F.struct(
        span["kind"].alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        shape.alias("shape"),
        listed.alias("listed"),
        context.alias("context"),
        F.least(count, F.lit(16)).alias("digits"),
    )


VOTES = ("shape", "listed", "context")
FEATURES = ("kind", *VOTES, "digits")


def posteriors(patterns: list[dict], steps: int = 50) -> list[float]:
    """How likely candidates with each pattern of votes are personal data.

    ``patterns`` have the votes and the ``count`` of candidates. Expectation
    maximisation for one rate of each vote of each labeler, given the truth;
    it starts from the majority. A pseudo-count keeps rates off 0 and 1.
    """
    chance = [1 / (1 + math.exp(-2 * sum(p[v] for v in VOTES))) for p in patterns]
    for _ in range(steps):
        sides = []
        for share in (chance, [1 - c for c in chance]):
            weight = [s * p["count"] for s, p in zip(share, patterns, strict=True)]
            total = sum(weight)
            rates = {
                (v, value): (1 + sum(w for w, p in zip(weight, patterns, strict=True) if p[v] == value))
                / (3 + total)
                for v in VOTES
                for value in (-1, 0, 1)
            }
            sides.append((math.log(1 + total), rates))
        chance = []
        for p in patterns:
            yes, no = (prior + sum(math.log(rates[v, p[v]]) for v in VOTES) for prior, rates in sides)
            chance.append(1 / (1 + math.exp(min(max(no - yes, -500), 500))))
    return chance


def classifier(patterns: list[dict]) -> dict[tuple[str, str], float]:
    """Log odds of each value of each feature, and of ("", "") the prior ones.

    Naive Bayes, trained on the estimated truth of all candidates.
    """
    odds = {("", ""): [1.0, 1.0]}
    for p, chance in zip(patterns, posteriors(patterns), strict=True):
        for key in (("", ""), *((f, str(p[f])) for f in FEATURES)):
            pair = odds.setdefault(key, [1.0, 1.0])
            pair[0] += chance * p["count"]
            pair[1] += (1 - chance) * p["count"]
    base = math.log(odds["", ""][0] / odds["", ""][1])
    return {
        key: math.log(yes / no) - (base if key[0] else 0.0) for key, (yes, no) in odds.items()
    }


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, and with ``sure`` and ``spans``: arrays of (kind, start, end).

    ``sure`` has the spans of the four patterns, ``spans`` also the candidates
    that were accepted; both are sorted by start and then kind. Positions are
    code points, the end is exclusive. Null and empty texts have no spans.
    Other columns with these names are replaced.
    """
    work = Workspace(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("text", "sure", "maybe", "spans")]
    text = F.coalesce("text", F.lit(""))
    sure = docs.select(*own, text.alias("text")).withColumn("sure", sure_spans(F.col("text")))
    apart = lambda span: ~F.exists(
        "sure", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])
    )
    maybe = F.filter(
        F.concat(
            found(F.col("text"), SPOKEN_EMAIL, "email"), found(F.col("text"), LOCAL_PHONE, "phone")
        ),
        apart,
    )
    judged = F.transform(maybe, lambda span: with_votes(F.col("text"), span))
    seen = work.keep(sure.select(*own, "sure", judged.alias("maybe")), "seen")

    patterns = (
        seen.select(F.explode("maybe").alias("m"))
        .groupBy(*[F.col(f"m.{f}").alias(f) for f in FEATURES])
        .count()
        .collect()
    )
    odds = classifier([row.asDict() for row in patterns])
    weights = F.create_map(*[F.lit(x) for k, v in odds.items() for x in (":".join(k), v)])

    def accepted(span: Column) -> Column:
        parts = [F.try_element_at(weights, F.concat(F.lit(f"{f}:"), span[f].cast("string"))) for f in FEATURES]
        return sum(parts, F.lit(odds["", ""])) > 0

    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])

    def listed(spans: Column) -> Column:
        keyed = F.transform(
            spans, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"])
        )
        return F.transform(
            F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"])
        )

    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    added = plain(F.filter("maybe", accepted))
    return seen.select(
        *own,
        listed(plain(F.col("sure"))).alias("sure"),
        listed(F.concat(plain(F.col("sure")), added)).alias("spans"),
    )
