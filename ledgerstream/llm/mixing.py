"""Sources mixed to target weights by capped water-filling.

All words are shared out among the sources by weight. A source can be repeated a
few times at most; what it cannot take is shared out among the others by weight,
until no source is above its limit. Each document is then taken as many whole
times as its source needs, and a share of them once more: documents are ordered
by a seeded hash, and those up to a cut in that order are taken again.

Only DataFrame functions are used. Sources are the only thing that is sorted as a
whole; the cut in a source is found from sums over slices of the hash order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm.columns import durable

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
SEED = 17
SLICES = 4_096
#: Plans of up to so many sources are sent to every task, so that texts need not be shuffled.
BROADCAST_SOURCES = 100_000
_TURN = 2.0**53


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn. Targets add up
    to all sizes and stay within ``max_epochs`` times the source's size.
    """
    totals = durable(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = durable(totals.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:  # each turn caps at least one more source, or ends
        above = limit <= F.col("weight") * F.lit(level)
        row = weighed.agg(F.sum("source_size").alias("words"), F.count_if(above).alias("capped"),
                          F.sum(F.when(above, limit)).alias("taken"),
                          F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if row["capped"] == capped or not row["open"] or not row["words"]:
            break
        capped = row["capped"]
        level = (row["words"] - (row["taken"] or 0)) / row["open"]
    return weighed.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def _turn(seed: int) -> Column:
    """A document's place in the seeded order, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(_TURN)


def source_cuts(sizes: DataFrame, targets: DataFrame, seed: int = SEED, slices: int = SLICES) -> DataFrame:
    """``targets`` with ``whole`` repetitions and the ``cut`` up to which documents are taken once more.

    ``sizes`` (doc_id, source, size) is summed up by slices of the seeded order; only
    the slice in which a source's share is reached is looked at by document.
    """
    plan = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(1)).withColumn(
        "extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    placed = sizes.select("source", "size", _turn(seed).alias("turn")).withColumn(
        "slice", F.floor(F.col("turn") * slices))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    sums = placed.groupBy("source", "slice").agg(F.sum("size").alias("in_slice")).withColumn(
        "before", F.sum("in_slice").over(upto) - F.col("in_slice"))
    edge = durable(_by_source(sums, plan).where("before <= extra and extra < before + in_slice")
                   .select("source", F.col("slice").alias("edge"), "before", "extra"))
    within = Window.partitionBy("source").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    last = durable(_by_source(placed, edge).where("slice = edge")
                   .withColumn("sum", F.col("before") + F.sum("size").over(within))
                   .where(F.col("sum") - F.col("size") / 2 <= F.col("extra"))  # in if most of it fits
                   .groupBy("source").agg(F.max("turn").alias("last")))
    # where no document of the edge slice fits, the cut is just before that slice
    start = F.col("edge") / slices - F.lit(1 / _TURN)
    return _by_source(_by_source(plan, edge.select("source", "edge"), "left"), last, "left").select(
        "source", "source_size", "target", "whole", F.coalesce("last", start, F.lit(-1.0)).alias("cut"))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    right = right.withColumnRenamed("source", "joined_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("joined_source")), how).drop("joined_source")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
             seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The sizes (doc_id, source, size) of ``docs`` and the plan of each source."""
    sizes = durable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return sizes, durable(source_cuts(sizes, source_targets(sizes, weights, max_epochs), seed))


def with_repetitions(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, source, ...) with the plan of their source and ``times``, how often each is taken."""
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return _by_source(docs, plan).withColumn(
        "times", (F.col("whole") + F.when(_turn(seed) <= F.col("cut"), 1).otherwise(0)).cast("int"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
               seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text).

    ``taken`` is the words that the mix takes, repeats counted. Documents without a
    word take nothing. Rows with the same doc_id and source are taken alike. Other
    columns are dropped.
    """
    sizes, plan = plan_mix(docs, weights, max_epochs, seed)
    return with_repetitions(sizes, plan, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns as they are.

    ``docs`` needs doc_id, source and text. The texts are not shuffled, save by a
    join with more sources than can be broadcast.
    """
    _, plan = plan_mix(docs, weights, max_epochs, seed)
    whole = docs.select("doc_id", "source", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    times = with_repetitions(whole, plan, seed)
    return times.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
