"""Mixing a corpus to target weights by iterative proportional fitting.

Documents are counted in cells, one for each combination of the margins' values (say source,
language and topic). The cells' token weights are then raked: scaled to meet one margin's target
shares after the other, again and again, until all margins hold at once. A document is sampled
with its cell's raked weight relative to the tokens that the cell has. A sample of a given size
keeps cells whole that have less than their weight asks for, and the others make up for them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import written

# Words that mark a text as belonging to a topic, in the order in which they are looked for.
TOPIC_WORDS = {
    "legal": ("license", "copyright", "warranty"),
    "technical": ("http://", "https://", "token =", "key ="),
    "contact": ("@",),
}
OTHER_TOPIC = "general"
MISSING = "(none)"
# Scripts that write words without spaces between them. A character of theirs counts as a word.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# Cells that one task rakes at most; with more, the work is spread.
CELLS_A_TASK = 50_000
BROADCAST_CELLS = 100_000


def topic(text: Column) -> Column:
    """The first topic of ``TOPIC_WORDS`` with a word in the text, in any case, or ``general``."""
    low = F.lower(text)
    marked = [
        F.when(reduce(or_, [low.contains(word) for word in words]), name) for name, words in TOPIC_WORDS.items()
    ]
    return F.coalesce(*marked, F.lit(OTHER_TOPIC))


def tokens(text: Column) -> Column:
    """The number of words separated by white space, or of characters in scripts without spaces; 0 for a missing text."""
    # Looking up each character's script takes long. No text without characters from Thai on has any of these scripts.
    either = F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+"))
    found = F.when(text.rlike(r"[\x{E00}-\x{10FFFF}]"), either).otherwise(F.regexp_count(text, F.lit(r"\S+")))
    return F.coalesce(found, F.lit(0)).cast("long")


def _lift(group: list[str], target: Column, weight: Column, most: Column, cells: list[str]) -> Column:
    """What to multiply a group's weights by so that they sum to ``target``, none counting for more than its ``most``.

    Some cells reach their most, first those closest to it. Each number of them gives a factor for the
    rest, and the largest of these factors is the one that fits. ``cells`` are the columns that tell cells apart.
    """
    near = F.try_divide(weight, most)
    before = Window.partitionBy(*group).orderBy(near.desc(), *[F.desc(c) for c in cells]).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy(*group).orderBy(near.asc(), *[F.asc(c) for c in cells]).rowsBetween(Window.unboundedPreceding, 0)
    return F.try_divide(target - F.coalesce(F.sum(most).over(before), F.lit(0.0)), F.sum(weight).over(rest))


def rake(
    cells: DataFrame,
    margins: Mapping[str, float | Mapping[str, float]],
    tolerance: float = 1e-6,
    max_rounds: int = 60,
    share: float | None = None,
) -> DataFrame:
    """``cells`` (the margins' columns and tokens) with the column weight, which sums to 1 and meets all targets.

    A margin's target is a table of shares or an exponent. An exponent e gives each value a share in
    proportion to its tokens to the power e: 1 keeps the corpus as it is, 0 makes values equal. Values that
    a table doesn't list share what its shares leave of 1, in proportion to their tokens, or nothing.

    With ``share``, the weights are those of a sample with that share of all tokens, and no cell weighs more than its
    tokens allow. A value with too few tokens for its target counts with all of them; the others keep their proportions.
    """
    n, size = cells.agg(F.count("*"), F.sum("tokens")).first()
    sample = F.lit(float((share or 1.0) * (size or 1)))
    most = F.col("tokens") / sample
    cells = cells.coalesce(1) if n <= CELLS_A_TASK else cells
    everything = Window.partitionBy()
    for name, target in margins.items():
        own = Window.partitionBy(name)
        total = F.sum("tokens").over(own)
        cells = cells.withColumn("_total", total.cast("double")).withColumn("_parts", F.count("*").over(own))
        if isinstance(target, Mapping):
            listed = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])[F.col(name)] if target else F.lit(None)
            cells = cells.withColumn("_listed", listed.cast("double"))
            free = F.when(F.col("_listed").isNull(), F.col("_total"))
            rest = max(0.0, 1.0 - sum(target.values()))
            goal = F.coalesce("_listed", rest * free / F.sum(free / F.col("_parts")).over(everything))
        else:
            goal = F.when(F.col("_total") > 0, F.pow("_total", F.lit(float(target)))).otherwise(0.0)
        cells = cells.withColumn("_share", goal)
        cells = cells.withColumn(
            f"_{name}", F.coalesce(F.try_divide("_share", F.sum(F.col("_share") / F.col("_parts")).over(everything)), F.lit(0.0))
        )
        if share is not None:
            part, all_of_it = F.col(f"_{name}") / F.col("_parts"), F.col("_total") / sample
            cells = cells.withColumn("_lift", _lift([], F.lit(1.0), part, all_of_it / F.col("_parts"), [*margins]))
            lift = F.coalesce(F.max("_lift").over(everything), F.lit(0.0))
            cells = cells.withColumn(f"_{name}", F.least(F.col(f"_{name}") * lift, all_of_it))
    wanted = [f"_{name}" for name in margins]
    cells = written(cells.withColumn("weight", F.col("tokens").cast("double")).select(*margins, "tokens", "weight", *wanted), "cells")
    miss = float("inf")
    for _ in range(0, max_rounds, 4):
        cells = cells.coalesce(1) if n <= CELLS_A_TASK else cells
        for _ in range(4):
            for name in margins:
                own = Window.partitionBy(name)
                if share is None:
                    lift = F.try_divide(f"_{name}", F.sum("weight").over(own))
                else:
                    cells = cells.withColumn("_lift", _lift([name], F.col(f"_{name}"), F.col("weight"), most, [*margins]))
                    lift = F.max("_lift").over(own)
                cells = cells.withColumn("weight", F.coalesce(F.col("weight") * lift, F.lit(0.0)))
        cells = written(cells.select(*margins, "tokens", "weight", *wanted), "cells")
        held = cells if share is None else cells.withColumn("weight", F.least("weight", most))
        before, miss = miss, _largest_miss(held, margins)
        # Targets that can't all hold at once come no closer; going on would only empty cells.
        if miss <= tolerance or miss > 0.99 * before:
            break
    return held.select(*margins, "tokens", "weight")


def _largest_miss(cells: DataFrame, margins) -> float:
    """The largest difference between a value's weight and its target share."""
    missed = [
        cells.groupBy(name).agg(F.abs(F.sum("weight") - F.first(f"_{name}")).alias("miss")).select("miss") for name in margins
    ]
    every = missed[0]
    for one in missed[1:]:
        every = every.unionAll(one)
    return every.agg(F.max("miss")).first()[0] or 0.0


def mix(
    docs: DataFrame,
    margins: Mapping[str, float | Mapping[str, float]],
    columns: Mapping[str, Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 5,
    share: float | None = None,
) -> DataFrame:
    """``docs`` with the struct column ``mix``: its margin values, tokens, probability and sampled.

    ``columns`` says how to compute each margin's value; a missing value is a value of its own. The
    probability is the raked weight of the document's cell for each of its tokens, scaled so that the sample
    has about ``share`` of all tokens. Cells that are too scarce for their targets are kept whole and don't make the
    sample smaller. Without ``share``, the largest probability is 1: the sample has exactly the target shares and is
    as large as it can be without repeating documents, however small the scarcest cell makes it. Equal rows are sampled together. Documents without tokens have probability 0 only if
    their whole cell has none.
    """
    values = [F.coalesce(columns[name].cast("string"), F.lit(MISSING)).alias(name) for name in margins]
    counted = F.struct(*values, tokens(F.col(text_col)).alias("tokens"))
    cells = docs.select(counted.alias("c")).select("c.*").groupBy(*margins).agg(F.sum("tokens").alias("tokens"))
    cells = rake(written(cells, "cells"), margins, share=share)
    ratio = F.coalesce(F.try_divide("weight", "tokens"), F.lit(0.0))
    rates = cells.withColumn("_ratio", ratio)
    largest, size = rates.agg(F.max("_ratio"), F.sum("tokens")).first()
    whole = (largest or 1.0) if share is None else 1 / (share * (size or 1))
    rates = rates.select(F.struct(*margins).alias("_cell"), F.least(F.col("_ratio") / whole, F.lit(1.0)).alias("_rate"))
    if cells.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 31)) / float(1 << 31)
    found = docs.withColumn("mix", counted).join(rates, F.struct(*[F.col("mix")[m] for m in margins]) == F.col("_cell"))
    return found.withColumn(
        "mix", F.col("mix").withField("probability", F.col("_rate")).withField("sampled", drawn < F.col("_rate"))
    ).drop("_cell", "_rate")


# Sources and languages count for less the larger they are; topics keep their shares.
CORPUS_MARGINS = {"source": 0.8, "lang": 0.8, "topic": 1.0}
# The share of the corpus's tokens that is sampled.
CORPUS_SHARE = 0.75


def mix_corpus(docs: DataFrame) -> DataFrame:
    """:func:`mix` for a table of documents, by source, language and topic."""
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}
    return mix(docs, CORPUS_MARGINS, columns, share=CORPUS_SHARE)
