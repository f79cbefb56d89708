"""Personal data in texts: rules, and weakly supervised spans beyond them.

Everything that touches rows is a Spark SQL expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources import materialize

KINDS = ("email", "ip", "card", "phone")
# Base patterns. Look-behinds and possessive loops change no match: they only
# keep long runs of letters or digits from being searched again at each place.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser candidates, which count only if the trained classifier accepts them.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{2,63}+){1,4}+",
    "phone": r"(?<![0-9A-Za-z+.(-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-]|\.[0-9])",
}
# Gazetteers: what known values of a kind look like.
KNOWN = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5][0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+(1|7|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9][0-9]{2}\)?[ .-][2-9])",
}
# Words just before a span that speak for a kind, and ones that speak against any.
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|address|server|host|from|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|fax|mobile|cell|whatsapp|contact)\b",
}
AGAINST = r"(?i)(\b(version|isbn|issn|part|order|invoice|serial|section|no|id)\b|[=#$/_])[^A-Za-z]*$"
CONTEXT = 32
LABELERS = ("rule", "known", "cue", "against")
ROUNDS = 50
OPEN, CLOSE, NEITHER = "\x01", "\x02", "\x04"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their place: an array of (kind, start, end,
    value, before). Spark has no function for places, so each match is put between
    two marks, the text is cut at the first ones, and lengths are summed up."""
    marked = F.regexp_replace(text, f"({pattern})", f"{OPEN}$1{CLOSE}")
    parts = F.split(marked, OPEN)

    def add(done: Column, part: Column) -> Column:
        value = F.substring_index(part, CLOSE, 1)
        start = done["at"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"),
                        (start + F.length(value)).alias("end"), value.alias("value"),
                        done["before"].alias("before"))
        return F.struct((start + F.length(part) - 1).alias("at"),
                        F.right(F.substring_index(part, CLOSE, -1), F.lit(CONTEXT)).alias("before"),
                        F.array_append(done["spans"], span).alias("spans"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
    begin = F.struct(F.length(parts[0]).alias("at"), F.right(parts[0], F.lit(CONTEXT)).alias("before"),
                     none.alias("spans"))
    found = F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), begin, add)["spans"]
    return F.when(F.contains(marked, F.lit(OPEN)), found).otherwise(none)


def luhn(digits: Column) -> Column:
    """Whether the check sum over every second digit doubled ends in 0."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def valid(span: Column) -> Column:
    """The checks that a match of a base pattern has to pass."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    n = F.length(digits)
    return (F.when(span["kind"] == "ip", F.forall(
                F.split(span["value"], r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False))))
            .when(span["kind"] == "card", F.when(n.between(14, 19), luhn(digits)).otherwise(False))
            .when(span["kind"] == "phone", n.between(10, 15)).otherwise(True))


def _by_kind(kind: Column, patterns: dict[str, str], tested: Column) -> Column:
    tests = [F.when(kind == name, tested.rlike(pattern)) for name, pattern in patterns.items()]
    return F.coalesce(*tests, F.lit(False))


def votes(span: Column, base: bool) -> Column:
    """What each of the LABELERS says about a span: 1 for, -1 against, 0 nothing."""
    told = lambda test, yes, no: F.when(test, yes).otherwise(no)
    return F.array(F.lit(1 if base else 0), told(_by_kind(span["kind"], KNOWN, span["value"]), 1, -1),
                   told(_by_kind(span["kind"], CUES, span["before"]), 1, 0),
                   told(span["before"].rlike(AGAINST), -1, 0))


def estimate_reliabilities(patterns: dict[tuple[int, ...], int]) -> tuple[dict, dict]:
    """Expectation-maximisation over vote patterns and their frequencies.

    Labelers err independently given the truth. Returns each labeler's
    probability of each vote for true and false spans, and each pattern's
    probability of being a true span.
    """
    share = 0.5
    chance = {(i, truth, vote): 0.7 if vote == (1 if truth else -1) else 0.15
              for i in range(len(LABELERS)) for truth in (0, 1) for vote in (-1, 0, 1)}
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for pattern in patterns:
            true, false = (math.prod((chance[i, t, v] for i, v in enumerate(pattern)), start=s)
                           for t, s in ((1, share), (0, 1 - share)))
            belief[pattern] = true / (true + false)
        mass = {t: sum(n * (belief[p] if t else 1 - belief[p]) for p, n in patterns.items()) for t in (0, 1)}
        share = (mass[1] + 1) / (mass[0] + mass[1] + 2)
        for i, t, v in chance:
            seen = sum(n * (belief[p] if t else 1 - belief[p]) for p, n in patterns.items() if p[i] == v)
            # Ten imagined spans keep a labeler from turning round on few rows.
            chance[i, t, v] = (seen + 10 * (0.7 if v == (1 if t else -1) else 0.15)) / (mass[t] + 10)
    return chance, belief


def train_classifier(patterns: dict[tuple[int, ...], int], belief: dict) -> tuple[float, ...]:
    """Logistic regression of the belief on the votes: a bias and a weight each."""
    weights = [0.0] * (len(LABELERS) + 1)
    total = sum(patterns.values()) or 1
    for _ in range(500):
        slope = [0.02 * w for w in weights]
        for pattern, n in patterns.items():
            inputs = (1, *pattern)
            odds = sum(w * x for w, x in zip(weights, inputs))
            miss = 1 / (1 + math.exp(-odds)) - belief[pattern]
            slope = [s + miss * x * n / total for s, x in zip(slope, inputs)]
        weights = [w - s for w, s in zip(weights, slope)]
    return tuple(weights)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       least: float = 0.9) -> DataFrame:
    """Spans of personal data in whole texts.

    Matches of the BASE patterns that pass their checks always count. Looser
    candidates are judged by labelers (rules, gazetteers, words around), whose
    reliabilities are estimated from how often they agree over the whole corpus;
    a classifier trained on that accepts a candidate from probability ``least``
    on, unless it overlaps a base span.

    Returns the key, ``base`` and ``spans``: arrays of (start, order, end, kind,
    value), sorted, where ``order`` is the place of the kind in KINDS, places are
    in code points and ``end`` is exclusive. Null texts count as empty, repeated
    rows give repeated results, and other columns are ignored.
    """
    body = F.translate(F.coalesce(F.col(text), F.lit("")), OPEN + CLOSE, NEITHER * 2)
    rows = docs.select(F.col(key).alias("key"), body.alias("body"))
    rules = F.concat(*[matches(F.col("body"), p, k) for k, p in BASE.items()])
    loose = F.concat(*[matches(F.col("body"), p, k) for k, p in LOOSE.items()])
    voted = lambda spans, base: F.transform(spans, lambda s: s.withField("votes", votes(s, base)))
    found = materialize(rows.select("key", voted(F.filter(rules, valid), True).alias("base"), loose.alias("loose"))
                        .select("key", "base", voted(F.filter("loose", lambda s: ~F.exists(
                            "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))), False)
                                .alias("loose")), "spans")
    counts = (found.select(F.explode(F.concat("base", "loose")).alias("span")).groupBy("span.votes").count().collect())
    patterns = {tuple(r[0]): r[1] for r in counts}
    bias, *weights = train_classifier(patterns, estimate_reliabilities(patterns)[1])

    def accepted(span: Column) -> Column:
        odds = F.lit(bias)
        for i, weight in enumerate(weights):
            odds = odds + span["votes"][i] * weight
        return odds >= math.log(least / (1 - least))

    order = F.array(*map(F.lit, KINDS))
    plain = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["value"].alias("value"))))
    return found.select(F.col("key").alias(key), plain(F.col("base")).alias("base"),
                        plain(F.concat("base", F.filter("loose", accepted))).alias("spans"))
