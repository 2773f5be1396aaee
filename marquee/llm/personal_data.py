"""Personal data in texts: addresses and numbers that name a person or their machine, found without labelled examples.

Strict patterns find what is certainly well formed. They miss what stands side by side or is written in other ways, such as two card
numbers with a space between, or a phone number without its country. Looser patterns propose such spans, and four labelers
vote on every span: its form, lists of known prefixes and endings, the words before it and the characters that touch it.
Expectation-maximisation estimates from the votes alone how reliable each labeler is. The resulting probabilities are the labels from which
a classifier of spans learns, and what it is sure of is added to the strict finds.

All work is done by Spark's own functions. One pass over the texts writes the spans of each document; the model is estimated from
counts of these, and applying it is a projection.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import written

ROUNDS = 40
SURE = 0.9
# What the classifier looks at is counted in so many cells for each kind.
CELLS = 512
RESERVE = 10
VOTES = (-1, 0, 1)
BEFORE = 40

NUMBER_WORDS = r"(?i)\b(version|order|isbn|issn|page|section|figure|invoice|article|bestell|seite|rechnung|page|commande|facture|pedido|factura|página)\W*\w{0,3}\W*$"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds the strict spans that pass ``valid``. It starts only where a match can begin, so that long runs of digits or
    letters are read once. ``loose`` proposes others where ``hint`` is in the text. ``known`` are beginnings or endings that the
    kind usually has, and ``words`` usually stand before it.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    loose: str
    hint: str
    known: str
    words: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


LOCAL = "A-Za-z0-9._%+-"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        r"[A-Za-z0-9._+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,5}",
        r"[(\[]at[)\]]",
        r"(?i)[. )\]](com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|at|ch|be|pl|br|mx|us|ca|au|in|jp|cn|ru)$",
        r"(?i)(e-?mail|contact|write|kontakt|correo|courriel|adresse)\W*\w{0,3}\W*$",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        r"(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![0-9])",
        r"\[\.\]",
        r"^(?!0|10\.|127\.|22[4-9]|2[3-9][0-9])[0-9]{1,3}\D",
        r"(?i)\b(ip|host|server|address|login|from|dirección|serveur|adresse)\W*\w{0,3}\W*$",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
        _is_card,
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        r"[0-9]{4}[0-9 -]{9}",
        r"^(4|5[1-5]|2[2-7]|3[47]|35|6)",
        r"(?i)\b(card|visa|credit|debit|payment|karte|carte|tarjeta)\W*\w{0,3}\W*$",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|(?<![0-9.-])[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9]|[.-][0-9])",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"^(\+|\(?0)",
        r"(?i)\b(tel|telephone|phone|mobile|call|fax|telefon|teléfono|téléphone|móvil|handy)\W*\w{0,3}\W*$",
    ),
)


def running_sums(numbers: Column, block: int = 256) -> Column:
    """The sum of an array's numbers up to each place; long arrays are added up in blocks, so time grows little faster than length."""

    def within(part: Column) -> Column:
        start = F.array().cast("array<int>")
        return F.aggregate(part, start, lambda sums, n: F.concat(sums, F.array(n + F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)))))

    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block)), lambda at: at <= F.size(numbers))
    parts = F.transform(starts, lambda at: within(F.slice(numbers, at, F.lit(block))))
    # Each block goes on from the last sum of the one before.
    start = F.struct(F.lit(0).alias("base"), F.array().cast("array<array<int>>").alias("done"))
    joined = F.aggregate(
        parts,
        start,
        lambda so_far, part: F.struct(
            (so_far["base"] + F.element_at(part, -1)).alias("base"),
            F.concat(so_far["done"], F.array(F.transform(part, lambda s: s + so_far["base"]))).alias("done"),
        ),
    )
    return F.flatten(joined["done"])


def _with_spans(rows: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """``rows`` with an array column for each name in ``patterns``: its pattern's matches in ``text``.

    A match has its start, end and value and what stands around it. Patterns come with a condition on the text, which saves reading texts
    that have no match. Splitting a text at the pattern gives what lies between the matches, and lengths add up to places.
    """
    values = {f"{n}_values": F.when(where, F.regexp_extract_all("text", F.lit(p), F.lit(0))) for n, (p, where) in patterns.items()}
    rows = rows.withColumns(values)
    present = {n: F.size(f"{n}_values") > 0 for n in patterns}
    rows = rows.withColumns({f"{n}_gaps": F.when(present[n], F.split("text", p, -1)) for n, (p, _) in patterns.items()})

    def ends(name: str) -> Column:
        gaps, values = F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_values")), F.col(f"{name}_values")
        return F.when(present[name], running_sums(F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))))

    def spans(name: str) -> Column:
        def span(value: Column, at: Column) -> Column:
            end = F.get(f"{name}_ends", at)
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                F.right(F.get(f"{name}_gaps", at), F.lit(BEFORE)).alias("before"),
                F.left(F.get(f"{name}_gaps", at + 1), F.lit(1)).alias("after"),
            )

        return F.when(present[name], F.transform(f"{name}_values", span))

    rows = rows.withColumns({f"{n}_ends": ends(n) for n in patterns})
    return rows.select("id", *[spans(n).alias(n) for n in patterns])


def _judged(kind: Kind, spans: str, strict: bool) -> Column:
    """The spans with whether they are well formed, the labelers' votes and the cells of the classifier."""

    def vote(yes: Column, no: Column | None = None) -> Column:
        return F.when(yes, 1).when(F.lit(False) if no is None else no, -1).otherwise(0)

    def judge(span: Column) -> Column:
        value, before = span["value"], span["before"]
        valid = kind.valid(F.regexp_replace(value, r"[\[\]]", "") if kind.name == "ip" else value)
        touches = before.rlike(r"[\p{L}\p{N}_/=#]$") | span["after"].rlike(r"[\p{L}\p{N}_/=#]")
        form = F.left(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{L}+", "a"), F.lit(40))
        seen = [
            F.concat(F.lit("form "), form),
            F.concat(F.lit("valid "), valid.cast("string")),
            F.concat(F.lit("word "), F.lower(F.regexp_extract(before, r"(\p{L}+)\W*$", 1))),
            F.concat(F.lit("touches "), touches.cast("string")),
        ]
        return F.struct(
            F.lit(kind.name).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            valid.alias("valid"),
            F.lit(strict).alias("strict"),
            F.array(
                vote(valid, ~valid),
                vote(value.rlike(kind.known), ~value.rlike(kind.known)),
                vote(before.rlike(kind.words), before.rlike(NUMBER_WORDS)),
                vote(~touches, touches),
            ).alias("votes"),
            # The first cell of a kind counts all its spans.
            F.array(F.lit(0), *[(F.pmod(F.xxhash64(s), F.lit(CELLS - 1)) + 1).cast("int") for s in seen]).alias("cells"),
        )

    return F.coalesce(F.transform(spans, judge), F.array())


def _spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (id, text): the strict spans that are valid, and all others that are proposed or failed."""
    strict = {f"{k.name}_strict": (k.pattern, F.contains("text", F.lit("@")) if k.name == "email" else F.lit(True)) for k in KINDS}
    loose = {f"{k.name}_loose": (k.loose, F.col("text").rlike(k.hint)) for k in KINDS}
    rows = _with_spans(docs, strict | loose)
    strict = F.concat(*[_judged(kind, f"{kind.name}_strict", True) for kind in KINDS])
    loose = F.concat(*[_judged(kind, f"{kind.name}_loose", False) for kind in KINDS])
    rows = rows.select("id", strict.alias("strict"), loose.alias("loose"))
    rows = rows.select("id", F.filter("strict", lambda s: s["valid"]).alias("base"), F.filter("strict", lambda s: ~s["valid"]).alias("failed"), "loose")
    new = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    # What already failed as a strict match is no second piece of evidence.
    apart = F.filter(new, lambda s: ~F.exists("failed", lambda f: (f["start"] == s["start"]) & (f["end"] == s["end"])))
    return rows.select("id", "base", "failed", apart.alias("loose"))


# ---------------------------------------------------------------------------
# The model


def _with(value: Column, made: Callable[[Column], Column]) -> Column:
    """``made`` of a value that is computed once."""
    return F.transform(F.array(value), made)[0]


def _sums(true: Column | float, false: Column | float) -> Column:
    return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(name) for v, name in ((true, "true"), (false, "false"))])


def _reliabilities(patterns: Column, labelers: int, rounds: int) -> Column:
    """Expectation-maximisation over one kind's patterns of votes, given as (votes, n).

    The result holds the share of true spans, and how often each labeler votes -1, 0 or 1 on true and on false ones. Labelers
    count as independent. They begin as slightly better than chance, so that "true" means what most of them vote for.
    """
    first = F.struct(
        F.lit(0.5).alias("share"),
        F.array(*[F.array(F.lit(0.2), F.lit(0.3), F.lit(0.5)) for _ in range(labelers)]).alias("yes"),
        F.array(*[F.array(F.lit(0.5), F.lit(0.3), F.lit(0.2)) for _ in range(labelers)]).alias("no"),
    )

    def step(model: Column, _: Column) -> Column:
        judged = F.transform(patterns, lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), (p["n"] * _probability(model, p["votes"], labelers)).alias("true")))
        return _with(judged, lambda judged: _with(F.aggregate(judged, _sums(0.0, 0.0), lambda s, p: _sums(s["true"] + p["true"], s["false"] + p["n"] - p["true"])), lambda sums: F.struct(
            ((sums["true"] + 1) / (sums["true"] + sums["false"] + 2)).alias("share"),
            rates(judged, lambda p: p["true"], sums["true"]).alias("yes"),
            rates(judged, lambda p: p["n"] - p["true"], sums["false"]).alias("no"),
        )))

    def rates(judged: Column, part: Callable[[Column], Column], whole: Column) -> Column:
        """How the labelers vote on one side, with a vote of each sort added so that none is impossible."""
        return F.array(*[
            F.array(*[(F.aggregate(judged, F.lit(1.0), lambda s, p: s + F.when(p["votes"][i] == v, part(p)).otherwise(0.0)) / (whole + 3)) for v in VOTES])
            for i in range(labelers)
        ])

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), first, step)


def _probability(model: Column, votes: Column, labelers: int) -> Column:
    """How likely a span with these votes is true."""
    yes, no = [reduce(lambda a, b: a * b, [model[side][i][votes[i] + 1] for i in range(labelers)]) for side in ("yes", "no")]
    return model["share"] * yes / (model["share"] * yes + (1 - model["share"]) * no)


def span_weights(spans: DataFrame, rounds: int = ROUNDS) -> list[float]:
    """What each cell of the classifier adds to the log-odds of a span, by kind and cell, learned from judged spans.

    The votes of all spans come down to one row for each kind and pattern of votes, and what the classifier sees to a row a cell.
    """
    labelers = 4
    patterns = spans.groupBy("kind", "votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    models = patterns.groupBy("kind").agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    models = models.select("kind", "patterns", _reliabilities(F.col("patterns"), labelers, rounds).alias("model"))
    judged = models.select("kind", "model", F.explode("patterns.votes").alias("votes"))
    judged = written(judged.select("kind", "votes", _probability(F.col("model"), F.col("votes"), labelers).alias("true")), "judged-votes")
    seen = spans.join(F.broadcast(judged), ["kind", "votes"]).select("kind", "true", F.explode("cells").alias("cell"))
    cells = seen.groupBy("kind", "cell").agg(F.sum("true").alias("yes"), F.sum(1 - F.col("true")).alias("no"))
    whole = cells.filter("cell = 0").select("kind", ((F.col("yes") + 1) / (F.col("yes") + F.col("no") + 2)).alias("share"))
    # What was seen seldom counts as if the usual share of RESERVE more had been true, so that it says little.
    share = F.col("share")
    usual = F.log(share / (1 - share))
    odds = F.log((F.col("yes") + RESERVE * share) / (F.col("no") + RESERVE * (1 - share)))
    weight = F.when(F.col("cell") == 0, usual).otherwise(odds - usual)
    place = reduce(lambda c, k: c.when(F.col("kind") == k[1].name, k[0]), enumerate(KINDS), F.when(F.lit(False), 0)) * CELLS + F.col("cell")
    found = {r.place: r.weight for r in cells.join(F.broadcast(whole), "kind").select(place.alias("place"), weight.alias("weight")).collect()}
    return [found.get(i, 0.0) for i in range(len(KINDS) * CELLS)]


def find_personal_data(docs: DataFrame, sure: float = SURE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``base`` and ``spans``, arrays of (kind, start, end) in code points with the end left out.

    ``base`` are the valid strict matches, by kind and then by start. ``spans`` has them too, and those that the classifier adds because it
    gives them a probability of at least ``sure``. A span that overlaps a strict match is never added. Missing and empty texts have
    no spans. Every row has its own result, also with repeated or missing ids.
    """
    found = written(_spans(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))), "spans")
    weights = span_weights(found.select(F.inline(F.concat("base", "failed", "loose"))))
    weights = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    rows = found
    for number, kind in enumerate(KINDS):
        ours = F.filter("loose", lambda s: s["kind"] == kind.name)

        def odds(span: Column) -> Column:
            return F.aggregate(span["cells"], F.lit(0.0), lambda sum_, cell: sum_ + F.get(weights, cell + number * CELLS))

        added = F.filter(ours, lambda s: s["valid"] & (odds(s) >= math.log(sure / (1 - sure))))
        rows = rows.withColumn(kind.name, F.array_sort(F.concat(*[
            F.transform(part, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
            for part in (F.filter("base", lambda s: s["kind"] == kind.name), added)
        ])))

    def plain(span: Column, kind: Column) -> Column:
        return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    return rows.select(
        F.col("id").alias(id_col),
        F.transform("base", lambda s: plain(s, s["kind"])).alias("base"),
        F.concat(*[F.transform(kind.name, lambda s: plain(s, F.lit(kind.name))) for kind in KINDS]).alias("spans"),
    )
