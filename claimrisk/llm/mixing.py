"""Mix documents so that their tokens meet target shares by source, language and topic at once.

Iterative proportional fitting rakes the token weights of the (source, language, topic) cells:
each pass scales them to one set of targets after the other, until all hold together. A
document's chance to be drawn is its cell's raked weight against the tokens it has, so the
sample meets the targets in expectation while documents of a cell stay equally likely. Cells
with fewer tokens than a budget asks of them are kept whole, and the others fill it.

The texts are read once for the cell totals and once for the draw; the raking itself works on the
small table of cells. Tokens are counted in every text: by the pattern that tokenizers split it with,
which takes DataFrame functions alone, or by the tokenizer itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm.pieces import SPLIT_PATTERN
from claimrisk.llm.tables import small_side
from claimrisk.session import ensure_checkpoint_dir

# Topics by telling words, as a pattern on lower-case text and strings of which every match holds
# one; a text belongs to the topic with the most of them.
TOPIC_WORDS = {
    "legal": (r"\b(?:licen[sc]ed?|copyright|rights|warranty|liability)\b",
              ("licen", "copyright", "rights", "warranty", "liability")),
    "contact": (r"[\w.+-]@[\w-]++\.\w|https?://|\+\d{2}[ \d-]{7}", ("@", "://", "+")),
}
# Targets by exponent: a share s becomes proportional to s ** exponent, which lifts small groups.
TARGETS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
# The share of all tokens that is drawn into the mix of TARGETS.
BUDGET = 0.5
# Largest relative distance of a group's tokens from its target, and most passes to get there.
TOLERANCE, PASSES = 1e-3, 50


def tokens(text: str, count: Callable[[str], Column] | None = None) -> Column:
    """The tokens of a text as ``count`` finds them; 0 for null.

    Without ``count`` they are the words, numbers and groups of symbols and white space that byte-pair
    tokenizers cut a text into before they look up any vocabulary.
    """
    found = count(text) if count else F.regexp_count(text, F.lit(SPLIT_PATTERN))
    return F.coalesce(found, F.lit(0)).cast("long")


def topic(text: str, telling: dict[str, tuple[str, tuple[str, ...]]] = TOPIC_WORDS) -> Column:
    """The topic with the most telling words in the text, "general" without any; ties go to the later name.

    Most texts hold none of a topic's strings, which is found much faster than its pattern is searched.
    """
    lower = F.lower(text)
    candidates = [F.struct(F.lit(0).alias("n"), F.lit(True).alias("none"), F.lit("general").alias("topic"))]
    for name, (pattern, strings) in telling.items():
        possible = reduce(lambda a, b: a | b, [F.contains(lower, F.lit(s)) for s in strings])
        n = F.when(possible, F.regexp_count(lower, F.lit(pattern))).otherwise(0)
        candidates.append(F.struct(n.alias("n"), F.lit(False).alias("none"), F.lit(name).alias("topic")))
    return F.greatest(*candidates)["topic"]


def _target_shares(cells: DataFrame, by: str, target: float | dict) -> DataFrame:
    """(by, target_by): the wanted share of each group that has tokens, summing to 1."""
    groups = cells.groupBy(by).agg(F.sum("tokens").cast("double").alias("_tokens"))
    if isinstance(target, dict):
        wanted = F.lit(0.0)
        for value, share in target.items():
            wanted = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(float(share))).otherwise(wanted)
    else:
        wanted = F.pow("_tokens", F.lit(float(target)))
    groups = groups.select(by, F.when(F.col("_tokens") > 0, wanted).otherwise(0.0).alias("_wanted"))
    total = groups.agg(F.sum("_wanted")).first()[0]
    return groups.select(F.col(by).alias("_by"), (F.col("_wanted") / F.lit(total or 1.0)).alias(f"target_{by}"))


def _tokens_per_share(cells: DataFrame, by: str, budget: float) -> float:
    """The factor from a group's target share to its tokens at which all groups hold ``budget`` together.

    Groups that have less than their share are kept whole, and the others share the rest again.
    """
    groups = cells.groupBy(by).agg(F.sum("_room").alias("room"), F.first(f"target_{by}").alias("share"))
    factor = 0.0
    while True:
        whole = F.col("share") * F.lit(factor) >= F.col("room")
        kept, shares = groups.agg(F.sum(F.when(whole, F.col("room")).otherwise(0.0)),
                                  F.sum(F.when(whole, 0.0).otherwise(F.col("share")))).first()
        if not shares or (budget - kept) / shares <= factor * (1 + 1e-9):
            return factor
        factor = (budget - kept) / shares


def rake(cells: DataFrame, targets: dict[str, float | dict], budget: float) -> DataFrame:
    """Add ``growth`` to a table of cells with ``tokens``: the factor on a cell's tokens, at most 1, at which
    the cells hold ``budget`` tokens in the target shares.

    Cells and groups that have too few tokens are kept whole, and the others make up for them. If
    the targets contradict each other (some group only exists together with another one), the
    factors after PASSES passes are returned, which meet the last target exactly.
    """
    for by, target in targets.items():
        shares = _target_shares(cells, by, target)
        cells = cells.join(shares, F.col(by).eqNullSafe(F.col("_by"))).drop("_by")
    wanted = reduce(lambda a, b: a & b, [F.col(f"target_{by}") > 0 for by in targets]) & (F.col("tokens") > 0)
    cells = cells.withColumn("_room", F.when(wanted, F.col("tokens")).otherwise(0).cast("double")).checkpoint()
    budget = min(budget, cells.agg(F.sum("_room")).first()[0] or 0.0)
    for by in targets:
        factor = _tokens_per_share(cells, by, budget)
        room = F.sum("_room").over(Window.partitionBy(by))
        cells = cells.withColumn(f"target_{by}", F.least(F.col(f"target_{by}") * F.lit(factor), room))
    cells = cells.withColumn("growth", F.when(F.col("_room") > 0, 1.0).otherwise(0.0)).checkpoint()
    for _ in range(PASSES):
        off = []
        for by in targets:
            group, target = Window.partitionBy(by), F.col(f"target_{by}")
            # If the cells that grow more than this one are whole, the rest of the target is left for it and
            # those that grow less. The largest scale that follows for any cell is the one that fits.
            less = group.orderBy("growth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            whole = F.sum("_room").over(group) - F.sum("_room").over(less)
            left = F.sum(F.col("growth") * F.col("_room")).over(less)
            held = F.sum(F.least("growth", F.lit(1.0)) * F.col("_room")).over(group)
            off.append(f"_off_{by}")
            cells = cells.withColumns({"_scale": F.try_divide(target - whole, left),
                                       off[-1]: F.coalesce(F.abs(F.try_divide(held, target) - 1), F.lit(0.0))})
            scale = F.coalesce(F.max("_scale").over(group), F.lit(0.0))
            cells = cells.withColumn("growth", F.col("growth") * scale)
        cells = cells.checkpoint()
        worst = cells.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0]
        cells = cells.drop("_scale", *off)
        if worst is None or worst <= TOLERANCE:
            break
    return cells.withColumn("growth", F.least("growth", F.lit(1.0))).drop("_room")


def mix_documents(docs: DataFrame, targets: dict[str, float | dict] = TARGETS, tokens_col: str = "tokens",
                  id_col: str = "doc_id", seed: int = 42, budget: float | None = None) -> DataFrame:
    """Add ``weight``, ``probability`` and ``drawn`` to every document.

    ``targets`` names two or more grouping columns, each with an exponent or with explicit shares
    by value (values left out get none). ``budget`` is the share of all tokens to draw: groups too
    small for their target are then kept whole, and the others fill the budget. Without it all
    targets are met, so the cell that must grow the most has probability 1 and limits the sample,
    however small it is. ``weight`` (1 / probability) undoes the selection in estimates, null
    where the probability is 0. The draw depends on the id and the seed alone, so repeated rows
    are drawn together and a rerun draws the same. Null groups count as a group. Documents without
    tokens (or with null) say nothing about a mix and are drawn with their cell, or never if the
    whole cell is empty. The three new names replace columns of that name.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    groups = list(targets)
    cells = (docs.groupBy(*groups).agg(F.coalesce(F.sum(tokens_col), F.lit(0)).alias("tokens")).checkpoint())
    total, smallest = cells.agg(F.sum("tokens"), F.min(F.when(F.col("tokens") > 0, F.col("tokens")))).first()
    # No share of the smallest cell's tokens is more than any cell has, so all targets can be met.
    raked = rake(cells, targets, float((smallest if budget is None else budget * (total or 0)) or 0))
    most = 1.0 if budget is not None else raked.agg(F.max("growth")).first()[0] or 1.0
    chances = raked.select(*[F.col(g).alias(f"_cell_{g}") for g in groups], (F.col("growth") / F.lit(most)).alias("_chance"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_cell_{g}")) for g in groups])
    uniform = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (docs.join(small_side(chances), same, "left")
            .withColumns({"probability": F.col("_chance"), "weight": F.when(F.col("_chance") > 0, 1 / F.col("_chance")),
                          "drawn": uniform < F.col("_chance")})
            .drop("_chance", *[f"_cell_{g}" for g in groups]))


def draw_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   count: Callable[[str], Column] | None = None) -> DataFrame:
    """The documents drawn into the mix of TARGETS, with all their columns whatever their names.

    ``count`` gives the tokens of a text column, as the ``text_counter`` of a tokenizer does.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), tokens(text_col, count).alias("_tokens"),
                       *[(topic(text_col) if by == "topic" else F.col(by)).alias(f"_{by}") for by in TARGETS])
    mixed = mix_documents(rows, {f"_{by}": target for by, target in TARGETS.items()}, "_tokens", "_id",
                          budget=BUDGET)
    return mixed.where("drawn").select("_row.*")
