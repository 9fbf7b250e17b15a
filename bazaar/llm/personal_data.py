"""Personal data in texts, found by rules and by a classifier trained without labels.

Four kinds are defined by rules alone: e-mail and IP addresses, payment cards and phone
numbers.  Further candidates (secrets, account numbers, names) are judged by a
classifier.  Several labelers vote on every candidate or abstain: regular
expressions on its shape, a gazetteer of given names, and the words before it.
Expectation-maximisation estimates from agreement alone how reliable each
labeler is, and its estimates train a logistic span classifier.

Everything that touches texts is built from Spark's own functions.  Votes
are counted per combination, of which there is a fixed number, so
fitting takes a short loop over a small table.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.settings import ensure_checkpoint_dir

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "account", "name")
# Possessive quantifiers and run starts keep each search linear in the text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"[A-Za-z0-9_/+-](?<![A-Za-z0-9_/+-]{2})[A-Za-z0-9_/+-]{19,}+",
    "account": r"[0-9](?<![A-Za-z0-9.][0-9])[0-9]{7,}+(?![A-Za-z])",
    "name": r"\p{Lu}(?<!\p{L}{2})\p{Ll}++ \p{Lu}\p{Ll}++",
}
# Characters a text must hold for a kind to occur, checked before the search.
MARKS = {"email": "@", "phone": "+"}
# Common given names, the gazetteer.
GIVEN_NAMES = (
    "Anna", "Antonio", "Carlos", "Charles", "Daniel", "David", "Elena", "Elizabeth", "Emily", "Emma", "Hans", "James",
    "Jean", "Jennifer", "John", "José", "Juan", "Julia", "Karl", "Laura", "Linda", "Luis", "Maria", "María", "Marie",
    "Mary", "Michael", "Patricia", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sofia", "Susan", "Thomas", "William",
)
CONTEXT = 32  # characters before a candidate that labelers see


def luhn(value: Column) -> Column:
    """Whether a number's digits pass the Luhn check."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = "0246813579"  # digit sum of twice each digit

    def worth(at: Column) -> Column:
        digit = F.substring(digits, at + 1, F.lit(1))
        return F.when(at % 2 == 1, F.translate(digit, "0123456789", doubled)).otherwise(digit).cast("int")

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda sum_, at: sum_ + worth(at))
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The rule a match of a kind must meet beyond its pattern."""
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.|$)){4}$")
    if kind == "card":
        return luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def spans_of(kind: str, found: str, between: str) -> Column:
    """Matches of a kind with their places, from the matches and the texts between them."""
    pieces = F.zip_with(F.col(found), F.slice(between, 1, F.size(found)), lambda value, gap: F.struct(
        value.alias("value"), gap.alias("gap")))
    nothing = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string,before:string>>)")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["value"].alias("value"), F.right(piece["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.size(found) == 0, nothing).otherwise(F.filter(placed, lambda span: is_valid(kind, span["value"])))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_base`` (spans set by rules) and ``_added`` (candidates that overlap none of them)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    searched = {}
    for kind, pattern in PATTERNS.items():
        mark = F.contains(text, F.lit(MARKS[kind])) if kind in MARKS else F.lit(True)
        searched[f"_{kind}"] = F.when(mark, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(
            F.expr("cast(array() as array<string>)"))
    gaps = {f"_{kind}_gaps": F.when(F.size(f"_{kind}") > 0, F.split(text, pattern, -1))
            for kind, pattern in PATTERNS.items()}
    found = docs.withColumns(searched).withColumns(gaps)
    found = found.withColumns({
        "_base": F.concat(*[spans_of(kind, f"_{kind}", f"_{kind}_gaps") for kind in BASE_KINDS]),
        "_added": F.concat(*[spans_of(kind, f"_{kind}", f"_{kind}_gaps") for kind in ADDED_KINDS])})
    free = F.filter("_added", lambda span: ~F.exists("_base", lambda base: (base["start"] < span["end"])
                                                     & (span["start"] < base["end"])))
    return found.withColumn("_added", free).drop(*searched, *gaps)


def vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


# Labelers: each sees a candidate and votes for (+) or against (-) personal data, or abstains (0).
LABELERS: dict[str, Callable[[Column], Column]] = {
    "shape": lambda span: vote(
        span["value"].rlike(r"^([0-9a-f]{24,}|[0-9A-F]{24,}|[0-9]{16}|[A-Za-z0-9-]+@.+)$"),
        span["value"].rlike(r"^([A-Za-z]+[-_/])+[A-Za-z0-9]+$|^(19|20)[0-9]{6}$")),
    "gazetteer": lambda span: vote(
        F.split(span["value"], " ")[0].isin(*GIVEN_NAMES), span["kind"] == "name"),
    "context": lambda span: vote(
        span["before"].rlike(r"(?i)(token|secret|password|key|account|card|phone|call|mail|contact|name is|"
                             r"\b(mr|mrs|ms|dr|herr|frau|señora?|madame|monsieur))\W*$"),
        span["before"].rlike(r"(?i)(version|build|commit|isbn|page|figure|section|https?:\S*|www\.\S*)\W*$")),
    "assignment": lambda span: vote(span["before"].rlike(r"[=:]\s*[\"']?$"), span["before"].rlike(r"[\w/]$")),
}


def features(span: Column) -> Column:
    """What the classifier knows of a candidate: kind, votes and length class, as one short string."""
    size = F.when(F.length(span["value"]) < 16, "short").when(F.length(span["value"]) < 48, "middle").otherwise("long")
    return F.concat_ws(" ", span["kind"], *[labeler(span) for labeler in LABELERS.values()], size)


def estimate_truth(counts: dict[str, int], rounds: int = 30) -> dict[str, float]:
    """Probability that candidates with given features are personal data, by expectation-maximisation.

    Labelers are taken to err independently of each other.  Kinds set by
    rules are known to be true and anchor the estimate.
    """
    votes = {one: one.split(" ")[1:1 + len(LABELERS)] for one in counts}
    known = {one: one.split(" ")[0] in BASE_KINDS for one in counts}
    truth = {one: 1.0 if known[one] else (1 + cast.count("+")) / (2 + cast.count("+") + cast.count("-"))
             for one, cast in votes.items()}
    for _ in range(rounds):
        seen = [[defaultdict(lambda: 1.0) for _ in LABELERS] for _ in range(2)]
        total = [3.0, 3.0]
        prior = [1.0, 1.0]
        for one, count in counts.items():
            for state, share in enumerate((1 - truth[one], truth[one])):
                total[state] += count * share
                prior[state] += 0 if known[one] else count * share
                for labeler, cast in enumerate(votes[one]):
                    seen[state][labeler][cast] += count * share
        for one, cast in votes.items():
            if not known[one]:
                odds = math.log(prior[1] / prior[0]) + sum(
                    math.log(seen[1][at][v] / total[1]) - math.log(seen[0][at][v] / total[0])
                    for at, v in enumerate(cast) if v != "0")
                truth[one] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def fit_classifier(counts: dict[str, int], truth: dict[str, float], steps: int = 300) -> dict[str, float]:
    """Logistic regression on the features, weighted by their counts: a weight for each feature."""
    parts = {one: [f"{at}:{value}" for at, value in enumerate(one.split(" "))] for one in counts}
    weights: dict[str, float] = defaultdict(float)
    total = sum(counts.values())
    for _ in range(steps):
        slope: dict[str, float] = defaultdict(float)
        for one, count in counts.items():
            error = truth[one] - 1 / (1 + math.exp(-sum(weights[part] for part in parts[one])))
            for part in parts[one]:
                slope[part] += error * count / total
        for part, value in slope.items():
            weights[part] += 2.0 * value
    return weights


def accepted_features(docs: DataFrame) -> list[str]:
    """Feature strings that the trained classifier takes for personal data.

    Their number is bounded by the kinds, votes and length classes.
    """
    spans = docs.select(F.explode(F.concat("_base", "_added")).alias("span"))
    counts = {row["features"]: row["count"]
              for row in spans.groupBy(features(F.col("span")).alias("features")).count().collect()}
    if not counts:
        return []
    weights = fit_classifier(counts, estimate_truth(counts))
    return sorted(one for one in counts if one.split(" ")[0] in ADDED_KINDS
                  and sum(weights[f"{at}:{value}"] for at, value in enumerate(one.split(" "))) > 0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row: ``doc_id`` and ``personal_data``, an array of ``kind, start, end, value``.

    Places count characters from 0, ends are exclusive.  Spans are ordered by
    kind (email, ip, card, phone, then secret, account, name), then place.  A
    NULL or empty text has none.  Rows are judged one by one, so repeated rows stay repeated and
    ids may be missing; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = with_candidates(docs.select("doc_id", "text")).drop("text").checkpoint()
    accepted = accepted_features(found)
    added = F.filter("_added", lambda span: features(span).isin(*accepted)) if accepted else F.slice("_added", 1, 0)
    spans = F.transform(F.concat("_base", added), lambda span: F.struct(
        *[span[name].alias(name) for name in ("kind", "start", "end", "value")]))
    return found.select("doc_id", spans.alias("personal_data"))
