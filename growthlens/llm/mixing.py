"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from growthlens.llm.bytewords import WORD_PATTERN
from growthlens.llm.running import running_total


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Per source: ``source_size``, ``before`` (sizes of all sources ahead of
    it) and ``target``.

    Sources in code-point order, null last, take the weights in turn.  They
    split ``share`` of all sizes by weight; a target stops at ``max_epochs``
    times its source, and the excess is shared again among the others.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1).cast("long"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = running_total(totals, order, "one", "rank")
    ranked = running_total(ranked, order, "source_size", "upto")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = ranked.select(
        "source", "source_size", (F.col("upto") - F.col("source_size")).alias("before"),
        F.get(cycle, ((F.col("rank") - 1) % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("most")).checkpoint()

    # Each round stops the sources whose share exceeds what they may give; the
    # level only rises, so a stopped source stays stopped.
    level, stopped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        spare, free, now = weighted.agg(
            F.sum("source_size") * F.lit(share) - F.sum(F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if now == stopped or not free:
            break
        level, stopped = max(level, spare / free), now
    target = F.least(F.col("most"), F.col("weight") * F.lit(level)) if free else F.col("most")
    return weighted.select("source", "source_size", "before", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, max_epochs: int = 3,
                seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """One row per input row: its id, ``source``, ``size`` (words), its source's
    ``source_size`` and ``target``, ``copies`` (times the mix takes it, at most
    ``max_epochs``) and ``taken`` (words taken, repeats counted).

    Each source's documents stand in a shuffled queue, repeated up to
    ``max_epochs`` times.  An entry's virtual finish time is the words of its
    source up to its middle, divided by the source's target, so that a long
    document may end a little before the target or after it.  All entries
    are sorted by that time and taken until the budget is used up, so at any
    point each source has had its share, and at the end each is within one
    document of its target.

    The shuffle is keyed by ``seed`` and the id, so reruns agree.  A null text
    has size 0, and documents of size 0 are taken once, as they cost nothing.
    Null sources are one source.  Rows that repeat an id are separate entries.
    An empty table gives an empty result.
    """
    if not weights or min(weights) <= 0 or max_epochs < 1 or not 0 < share <= max_epochs:
        raise ValueError("weights must be positive, and share between 0 and max_epochs")
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.length(text_column)).alias("place"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    sources = source_targets(sized, weights, share, max_epochs).checkpoint()
    budget = round((sources.agg(F.sum("source_size")).first()[0] or 0) * share)

    queue = running_total(sized, [F.col("source").isNull(), F.col("source"), F.col("place"), F.col("id"), F.col("row")],
                          "size", "upto")
    placed = queue.withColumnRenamed("source", "s").join(sources, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    entries = (placed.where("size > 0")
               .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
               .select("row", "id", "place", "epoch", "size",
                       ((F.col("upto") - F.col("size") / 2 - F.col("before") + F.col("epoch") * F.col("source_size")) / F.col("target"))
                       .alias("finish")))
    served = running_total(entries, [F.col("finish"), F.col("place"), F.col("id"), F.col("epoch"), F.col("row")],
                           "size", "served")
    copies = served.where(F.col("served") - F.col("size") / 2 <= budget).groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    taken = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.coalesce("copies", F.lit(0))).cast("long")
    return (placed.join(copies, "row", "left").withColumn("copies", taken)
            .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
