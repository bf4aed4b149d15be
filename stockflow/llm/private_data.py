"""Personal data in texts: fixed patterns, plus secrets learned from weak labels.

E-mail addresses, IP addresses, card and phone numbers follow fixed rules.
Other identifiers (passwords, access tokens, account keys) have no fixed form:
labelers that look at a word's pattern, at a list of telling names before it
and at its context vote on every candidate. Expectation-maximisation estimates
how far each labeler can be relied on (Dawid and Skene, 1979); the resulting
probabilities train a small logistic classifier of spans, which decides.

All work on rows is done by DataFrame expressions. The driver sees only counts
per combination of votes and features, at most a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.shipping import ready

# Possessive repeats and the conditions before a match keep long runs linear
# without changing what is found.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
# Words of eight or more letters, digits, + / _ - with at least one digit.
WORD = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+"
# Names that tell what the value after them is.
NAMES = ("password", "passwd", "pwd", "passwort", "contraseña", "token", "secret", "key", "apikey", "bearer", "ssn", "iban", "passport", "account", "pin")
# What is assigned to such a name, whatever its length and letters; punctuation at its end is not part of it.
ASSIGNED = (
    r"(?<=[:=\x20\"'])(?<=(?<!\p{L})(?i:" + "|".join(NAMES) + r")[\"'\x20]{0,2}[:=][\x20\"']{0,2})"
    r"[^\s\"'<>\[\](){},;&:=.!?](?:[.!?:]*+[^\s\"'<>\[\](){},;&.!?:])*+|"
)
CANDIDATE = ASSIGNED + WORD
BEFORE = 24
# Long texts are cut into parts of so many characters to copy from, as finding a place takes time from the start of a string.
PART = 1000
RANKED = "struct<start:int,rank:int,end:int>"
LABELERS = ("pattern", "name", "context")
FEATURES = ("hex", "long", "mixed", "named", "assigned", "quoted")


def gathered(items: Column, state: dict[str, Column], step: Callable[[Column, Column], dict[str, Column]], kind: str) -> Column:
    """Go through an array in order with a running state; what each step puts out, as one array.

    ``step`` returns the new values of the state and under ``out`` an array with
    elements of type ``kind``. Every step copies the state and all output so far,
    so items are taken in blocks of about the square root of their number, and each
    block's output is appended to the whole once. Keep what is put out small, such
    as places, and look up texts afterwards.
    """
    none = F.array().cast(f"array<{kind}>")
    names = list(state)

    def block(whole: Column, some: Column) -> Column:
        def add(now: Column, item: Column) -> Column:
            new = step(now, item)
            return F.struct(*[new[n].alias(n) for n in names], F.concat(now["out"], new["out"]).alias("out"))

        start = F.struct(*[whole[n].alias(n) for n in names], none.alias("out"))
        return F.aggregate(some, start, add, lambda end: F.struct(*[end[n].alias(n) for n in names], F.concat(whole["out"], F.array(end["out"])).alias("out")))

    def blocks(all_items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_items))).cast("int")
        return F.when(F.size(all_items) > 0, F.transform(F.sequence(F.lit(1), F.size(all_items), F.greatest(size, F.lit(1))), lambda i: F.slice(all_items, i, size)))

    # An array of one element names a value, so that it is worked out once.
    cut = F.get(F.transform(F.array(items), blocks), 0)
    start = F.struct(*[v.alias(n) for n, v in state.items()], F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.coalesce(F.aggregate(cut, start, block, lambda end: F.flatten(end["out"])), none)


def found(text: Column, pattern: str, right: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Leftmost non-overlapping matches whose value is ``right``.

    Structs of start, end (code points), value and before, up to ``BEFORE``
    characters in front of the match.
    """
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    # The last gap has no match after it.
    matches = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda m: m["value"].isNotNull())

    def step(state: Column, match: Column) -> dict[str, Column]:
        begin = state["at"] + F.length(match["gap"])
        return {"at": begin + F.length(match["value"]), "out": F.array(begin)}

    def spans(matches: Column) -> Column:
        # What stands before a match may reach back over the match before it.
        earlier = F.concat(F.array(F.struct(F.lit("").alias("gap"), F.lit("").alias("value"))), matches)
        placed = F.arrays_zip(matches.alias("match"), earlier.alias("last"), gathered(matches, {"at": F.lit(0)}, step, "int").alias("start"))
        kept = F.filter(placed, lambda p: p["start"].isNotNull() & right(p["match"]["value"]))
        return F.transform(kept, lambda p: F.struct(
            p["start"].alias("start"), (p["start"] + F.length(p["match"]["value"])).alias("end"), p["match"]["value"].alias("value"),
            F.right(F.concat(p["last"]["gap"], p["last"]["value"], p["match"]["gap"]), F.lit(BEFORE)).alias("before")))

    return F.get(F.transform(F.array(matches), spans), 0)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum holds: every second digit from the right counts double, its digits added."""
    def value(i: Column) -> Column:
        d = F.ascii(F.substring(digits, F.length(digits) - i, F.lit(1))) - 48
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _ranked(spans: Column, rank: int) -> Column:
    """Spans without their value and with their kind's rank; ordered by start, then rank."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))


def fixed_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans: an array of start, rank (place in ``KINDS``), end."""
    digits = lambda v: F.length(_digits(v))
    rules = (
        (EMAIL, text.contains("@"), lambda v: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: F.forall(F.split(v, r"\."), lambda p: p.rlike("^0*[0-9]{1,3}$") & (F.right(p, F.lit(3)).cast("int") <= 255))),
        (CARD, text.rlike(r"[0-9][\x20-]?[0-9]"), lambda v: digits(v).between(14, 19) & _luhn(_digits(v))),
        (PHONE, text.contains("+"), lambda v: digits(v).between(10, 15)),
    )
    empty = F.array().cast(f"array<{RANKED}>")
    parts = []
    for rank, (pattern, possible, right) in enumerate(rules):
        parts.append(F.when(possible, _ranked(found(text, pattern, right), rank)).otherwise(empty))
    return F.array_sort(F.concat(*parts))


def candidates(text: Column) -> Column:
    """Words that may be secrets, with the votes of the labelers and the features of the classifier.

    Null for a text with neither digits nor anything assigned to a name.

    A vote is 1 (private), 0 (not) or -1 (no opinion).
    """
    def judged(s: Column) -> Column:
        value, before = s["value"], F.lower(s["before"])
        named = before.rlike(r"(?:^|[^\p{L}])(?:" + "|".join(NAMES) + r")[^\p{L}0-9]{0,5}$")
        assigned = before.rlike(r"[=:][\x20\"']{0,3}$")
        quoted = before.rlike(r"[\"']$")
        is_hex, is_long = value.rlike("^[0-9a-fA-F]+$"), F.length(value) >= 16
        mixed = value.rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]")
        votes = {
            "pattern": F.when(is_long & mixed, 1).when(named & assigned, -1).when(value.rlike("^[0-9]+$") | ~mixed, 0).otherwise(-1),
            "name": F.when(named, 1).otherwise(-1),
            "context": F.when(assigned, 1).when(before.rlike(r"\p{L}[,.]?\x20$"), 0).otherwise(-1),
        }
        features = dict(zip(FEATURES, (is_hex, is_long, mixed, named, assigned, quoted)))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.struct(*[votes[n].alias(n) for n in LABELERS]).alias("votes"),
            F.struct(*[features[n].cast("int").alias(n) for n in FEATURES]).alias("features"),
        )

    spans = F.transform(found(text, CANDIDATE), judged)
    return F.when(text.rlike("[0-9:=]"), spans)


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a candidate is private, for each combination of votes.

    Expectation-maximisation over two classes, in which every labeler has its
    own chances of each vote. It starts from the share of votes for "private".
    """
    def first(votes: tuple[int, ...]) -> float:
        given = [v for v in votes if v >= 0]
        return (sum(given) + 0.5) / (len(given) + 1)

    private = {votes: first(votes) for votes in counts}
    for _ in range(rounds):
        weight = {c: 1.0 + sum(n * (p if c else 1 - p) for (v, n), p in zip(counts.items(), private.values())) for c in (0, 1)}
        chance = {
            (i, vote, c): (0.1 + sum(n * (private[v] if c else 1 - private[v]) for v, n in counts.items() if v[i] == vote)) / (weight[c] + 0.3)
            for i, vote, c in product(range(len(LABELERS)), (-1, 0, 1), (0, 1))
        }
        for votes in counts:
            like = [weight[c] * math.prod(chance[i, v, c] for i, v in enumerate(votes)) for c in (0, 1)]
            private[votes] = like[1] / sum(like)
    return private


def span_classifier(rows: list[tuple[tuple[int, ...], float, int]], steps: int = 500) -> list[float]:
    """Logistic regression on features, probability and count; the last weight is the bias."""
    weights = [0.0] * (len(FEATURES) + 1)
    total = sum(n for *_, n in rows) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, p, n in rows:
            x = (*features, 1)
            miss = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - p
            slope = [g + miss * v * n / total for g, v in zip(slope, x)]
        weights = [w - 2.0 * g for w, g in zip(weights, slope)]
    return weights


def learn_secrets(marked: DataFrame) -> list[float] | None:
    """Weights of the span classifier, from the column ``candidates`` of all rows; None without candidates."""
    each = marked.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count().collect()
    if not each:
        return None
    counts: dict[tuple[int, ...], int] = {}
    for row in each:
        counts[tuple(row.votes)] = counts.get(tuple(row.votes), 0) + row["count"]
    private = reliabilities(counts)
    return span_classifier([(tuple(row.features), private[tuple(row.votes)], row["count"]) for row in each])


def all_spans(base: Column, found_candidates: Column, weights: list[float] | None) -> Column:
    """The fixed spans and the accepted candidates that overlap none of them, in order."""
    if weights is None:
        return base
    score = lambda c: sum((c["features"][n] * w for n, w in zip(FEATURES, weights)), F.lit(weights[-1]))
    none = F.array().cast(f"array<{RANKED}>")
    accepted = F.coalesce(_ranked(F.filter(found_candidates, lambda c: score(c) > 0), len(KINDS)), none)

    # In order of start, an accepted candidate waits until the next span begins behind it.
    # Candidates don't overlap each other, so no more than one waits; the last entry only lets it go.
    def step(state: Column, s: Column) -> dict[str, Column]:
        fixed = s["rank"] < len(KINDS)
        passed = F.filter(state["waiting"], lambda w: w["end"] <= s["start"])
        waits = ~fixed & (s["start"] >= state["reach"])
        return {
            "reach": F.when(fixed, F.greatest(state["reach"], s["end"])).otherwise(state["reach"]),
            "waiting": F.when(waits, F.array(s)).otherwise(none),
            "out": F.when(fixed, F.concat(passed, F.array(s))).otherwise(passed),
        }

    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(len(KINDS)).alias("rank"), F.lit(2**31 - 1).alias("end"))
    merged = gathered(F.array_sort(F.concat(base, accepted, F.array(last))), {"reach": F.lit(0), "waiting": none}, step, RANKED)
    return F.when(F.size(accepted) > 0, merged).otherwise(base)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined; learned spans are of kind secret."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "secret")])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))))


def mark(docs: DataFrame) -> DataFrame:
    """Add the columns base and candidates for every whole text; null is an empty text."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"base": fixed_spans(text), "candidates": candidates(text)})


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; spans that overlap become one. Null stays null."""
    ready(docs.sparkSession)
    weights = learn_secrets(mark(docs.select("text")))
    text = F.coalesce("text", F.lit(""))
    names = F.array(*[F.lit(f"[{k}]") for k in (*KINDS, "secret")], F.lit(""))

    def cleaned(parts: Column) -> Column:
        """The text with its spans replaced; ``parts`` is the text in parts of ``PART`` characters."""
        def between(a: Column, b: Column) -> Column:
            first = F.floor(a / PART).cast("int")
            held = F.slice(parts, first + 1, F.floor((b - 1) / PART).cast("int") - first + 1)
            return F.when(b > a, F.substring(F.array_join(held, ""), a % PART + 1, b - a)).otherwise("")

        def step(state: Column, s: Column) -> dict[str, Column]:
            return {"at": F.greatest(state["at"], s["end"]), "out": F.array(state["at"])}

        # What follows the last span comes before an empty span at the end of the text.
        end = F.struct(F.length(text).alias("start"), F.lit(len(KINDS) + 1).alias("rank"), F.length(text).alias("end"))
        spans = F.concat(F.col("__spans"), F.array(end))
        placed = F.arrays_zip(spans.alias("span"), gathered(spans, {"at": F.lit(0)}, step, "int").alias("at"))
        new = F.transform(placed, lambda p: F.when(p["span"]["start"] >= p["at"], F.concat(between(p["at"], p["span"]["start"]), F.get(names, p["span"]["rank"]))))
        return F.array_join(new, "")

    marked = docs.withColumns({"__base": fixed_spans(text), "__candidates": candidates(text)})
    marked = marked.withColumn("__spans", all_spans(F.col("__base"), F.col("__candidates"), weights))
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    new = F.when(F.size("__spans") > 0, F.get(F.transform(F.array(parts), cleaned), 0)).otherwise(F.col("text"))
    return marked.withColumn("text", new).select(*docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by kind and all places."""
    ready(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark(docs).drop("text").checkpoint()
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    spans = all_spans(F.col("base"), F.col("candidates"), learn_secrets(marked))
    return marked.select("doc_id", *counts, F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), as_text(spans).alias("spans"))
