"""Mixing sources to target sizes by entropy balancing.

Among all rates of documents that give each source its target of words, the
balanced ones stay closest to one copy of each document in relative entropy.
They have the form ``exp(tilt * size)``, up to a largest rate, with one tilt
for each source. The tilts solve a convex dual problem, here by Newton's
method on a table of document sizes. Rates are then rounded into copies: the
fractions decide, with a hash of each document as its draw, in which order a
source takes further copies. A copy longer than the words that its target still
misses is passed over, and the next ones go on filling the gap.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.shared import WORD, broadcast_if_small, text_mark
from carelens.session import materialize

#: Newton steps at most, the relative error of a source's words at which they end, and the largest tilt of a mean document.
STEPS, TOLERANCE, MAX_TILT = 60, 1e-4, 50.0
#: Parts of a source's copies by their place; only one part is ever sorted.
BINS = 4096


def n_words(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size; a row for each source) with each source's target.

    Sources in order of code points, null last, take ``weights`` in turn and
    share ``share`` of all words by them. A target stops at ``most`` times its
    source's size, and the others share the rest by weight.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit / weight; those after the last that does share what is left.
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    table = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    table = (table.withColumn("left", F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             .withColumn("weights_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
             .withColumn("level", F.col("left") / F.col("weights_left"))
             .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit")))
    # The first source that stays below its limit tells how the rest is shared; ties go by source, as above.
    first = F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", F.col("level").alias("level"))
    level = F.min(F.when(~F.col("full"), first)).over(everything)["level"]
    return table.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, where null equals null; ``right`` has a row for each source."""
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, left["source"].eqNullSafe(right["right_source"]), how).drop("right_source")


def balance(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """source, target, mean and tilt, from materialized ``sizes`` (source, size, n) and ``targets`` (source, target).

    Every step adds up, over the sizes of each source, the words that its tilt
    gives and their slope. A Newton step that leaves the bracket known so far
    is replaced by the bracket's middle.
    """
    means = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean")).filter("mean > 0")
    state = materialize(_same_source(means, targets.select("source", "target")).withColumns(
        {"tilt": F.lit(0.0), "low": F.lit(-MAX_TILT), "high": F.lit(MAX_TILT), "error": F.lit(1.0)}))
    for _ in range(STEPS):
        x, words = F.col("size") / F.col("mean"), F.col("n") * F.col("size") * _rate(most)
        slope = F.when(_rate(most) < most, words * x).otherwise(0.0)
        sums = (_same_source(sizes, broadcast_if_small(state)).groupBy("source", "target", "mean", "tilt", "low", "high")
                .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        over, error = F.col("words") > F.col("target"), F.abs(F.col("words") / F.col("target") - 1)
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        after = F.when(error < TOLERANCE, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = materialize(sums.select("source", "target", "mean", after.alias("tilt"), low.alias("low"), high.alias("high"), error.alias("error")))
        if (state.agg(F.max("error")).first()[0] or 0) < TOLERANCE:
            break
    return state.select("source", "target", "mean", "tilt")


def _rate(most: int) -> Column:
    """Copies of a document, before rounding; one where its source has no words."""
    exponent = F.coalesce(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(0.0))
    return F.least(F.exp(F.least(exponent, F.lit(MAX_TILT))), F.lit(float(most)))


def _places(most: int) -> list[Column]:
    """Places of a document's first to last copy in the order in which its source takes them.

    They are null for copies that the whole part of the rate gives. The copy
    for its fraction comes before any other, and first of all if the target is
    out of reach without the document.
    """
    rate, draw = _rate(most), (F.col("draw").bitwiseAND(F.lit(2**53 - 1)) + 0.5) / float(2**53)
    part, up = rate - F.floor(rate), F.ceil(rate)
    needed = (most - F.floor(rate)) * F.col("size") > F.col("slack")
    return [F.when((up == n) & (part > 0), draw / (draw + part) - needed.cast("int")).when((up < n) & (F.col("size") > 0), n - up + draw)
            for n in range(1, most + 1)]


def _copies(most: int) -> Column:
    def taken(place: Column) -> Column:
        return F.exists("passes", lambda p: (place > p["after"]) & (place < p["before"]) & (F.col("size") <= p["room"]))

    return reduce(add, (F.coalesce(taken(place), F.lit(False)).cast("long") for place in _places(most)), F.floor(_rate(most))).cast("long")


def _next_pass(rows: DataFrame, state: DataFrame, most: int) -> DataFrame:
    """``state`` after each source has taken, in order, the copies no longer than its gap, up to the first that the others leave no room for."""
    copies = (_same_source(rows, broadcast_if_small(state)).filter(F.col("size") <= F.col("gap"))
              .select("source", "size", "gap", "after", F.explode(F.array(*_places(most))).alias("place")).filter("place > after")
              .withColumn("bin", F.floor(F.col("place") * (BINS / (most + 1)))))
    over = F.sum("size").over(Window.partitionBy("source").orderBy("bin")) - F.col("gap")
    crossing = (copies.groupBy("source", "gap", "bin").agg(F.sum("size").alias("size")).withColumn("over", over).filter("over > 0")
                .groupBy("source").agg(F.min(F.struct("bin", (F.col("size") - F.col("over")).alias("room"))).alias("at"))
                .select("source", F.col("at.bin").alias("cut_bin"), F.col("at.room").alias("room")))
    in_bin = _same_source(copies.select("source", "size", "place", "bin"), broadcast_if_small(materialize(crossing))).filter("bin = cut_bin")
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    cuts = in_bin.withColumn("taken", taken).groupBy("source", "room").agg(
        F.min(F.when(F.col("taken") > F.col("room"), F.col("place"))).alias("before"), F.max(F.when(F.col("taken") <= F.col("room"), F.col("taken"))).alias("taken"))
    cuts = cuts.select("source", "before", (F.col("room") - F.coalesce("taken", F.lit(0))).alias("left"))
    # Without a cut every copy that fits is taken, and the source is done.
    before = F.coalesce("before", F.lit(float("inf")))
    this = F.array(F.struct("after", before.alias("before"), F.col("gap").alias("room")))
    return materialize(_same_source(state, cuts, "left").select(
        "source", "mean", "tilt", "slack", F.coalesce("left", F.lit(0.0)).alias("gap"), before.alias("after"),
        F.when(F.col("gap") > 0, F.concat("passes", this)).otherwise(F.col("passes")).alias("passes")))


def mixing_plan(rows: DataFrame, targets: DataFrame, most: int = 2) -> DataFrame:
    """What decides the copies of materialized ``rows`` (source, size, draw): the tilt of each source and its passes.

    Passes end when no document with copies to spare fits into what its source
    still misses. Each leaves out the copies too long for the gap before it, so
    a few are enough.
    """
    sizes = materialize(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    tilts = balance(sizes, targets, most)
    words = F.col("n") * F.col("size")
    sums = (_same_source(sizes, broadcast_if_small(tilts)).groupBy("source", "target", "mean", "tilt")
            .agg(F.sum(words).alias("words"), F.sum(words * F.floor(_rate(most))).alias("whole")))
    state = materialize(sums.select(
        "source", "mean", "tilt", (most * F.col("words") - F.col("target")).alias("slack"), (F.col("target") - F.col("whole")).alias("gap"),
        F.lit(-1.0).alias("after"), F.array().cast("array<struct<after:double,before:double,room:double>>").alias("passes")))
    while (state.agg(F.max("gap")).first()[0] or 0) > 0:
        state = _next_pass(rows, state, most)
    return broadcast_if_small(state.select("source", "mean", "tilt", "slack", "passes"))


def _rows(docs: DataFrame, first: Column, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return docs.select(first, F.col(source_col).alias("source"), n_words(text_col).alias("size"),
                       F.xxhash64(F.col(id_col), text_mark(text_col)).alias("draw"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often a mix takes each document.

    Returns one row per document: ``id_col``, source, size in words,
    source_size, target (of its source, see :func:`weighted_targets`), copies
    (0 to ``most``) and taken, the words of its copies. Null and empty texts
    have no words and one copy. Documents without a source are a source of
    their own. Rows that repeat an id and a text get equal copies.
    """
    rows = materialize(_rows(docs, F.col(id_col).alias("doc_id"), id_col, source_col, text_col))
    targets = materialize(weighted_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    mixed = _same_source(rows, mixing_plan(rows, targets, most), "left").withColumn("copies", _copies(most))
    return _same_source(mixed, broadcast_if_small(targets)).select(
        F.col("doc_id").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` with each document as often as :func:`mix_sources` takes it; texts aren't shuffled."""
    rows = materialize(_rows(docs, F.col(id_col).alias("doc_id"), id_col, source_col, text_col))
    targets = materialize(weighted_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    plan = mixing_plan(rows, targets, most)
    whole = _rows(docs, F.struct(*docs.columns).alias("document"), id_col, source_col, text_col)
    return _same_source(whole, plan, "left").select("document", F.explode(F.array_repeat(F.lit(1), _copies(most).cast("int")))).select("document.*")
