"""Mixing sources to target weights by weighted fair queueing.

Each source gets a share of the token budget by weight. A source may be read
up to ``max_repeats`` times; what it cannot fill is shared out again. Documents
are shuffled; each gets a virtual finish time, the tokens its source has spent
up to its end divided by the source's target, and a repeat goes on where the
last pass ended. All passes are then sorted by finish time in one global order
and cut where the running total reaches the budget, so every source is read at
its own rate and stops close to its target.

Defined results: a null source is a source of its own; documents of size zero
take part and add nothing; repeated rows are queued one by one; the shuffle
follows a hash of the document id, so a rerun makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import free_name, running_total, stored, word_count


def targets(sources: DataFrame, budget: int, max_repeats: int = 3) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: its share of ``budget``.

    Raises a common level until the budget is used: each pass closes the
    sources that are full and shares the rest among the others. Only sums over
    all sources reach the driver.
    """
    full = F.col("source_size") * max_repeats
    level, closed = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= full
        n, used, weight = sources.agg(F.count(F.when(over, 1)), F.sum(F.when(over, full)),
                                      F.sum(F.when(~over, F.col("weight")))).first()
        if n == closed or not weight:
            break
        closed, level = n, (budget - (used or 0)) / weight
    share = F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.least(full.cast("double"), share) if weight else full.cast("double"))


def take(rows: DataFrame, weights: DataFrame, budget: int | None = None,
         max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to ``rows`` (doc_id, source, size bigint).

    ``weights`` has one row (source, weight) for each source. ``budget``
    defaults to the total size.
    """
    queue = running_total(rows.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")),
                          [F.col("source"), F.col("turn"), F.col("doc_id"), F.col("size")], "size", "queue")
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("total_before").alias("source_start"))
    sources = stored(sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
                     .select("s.*", "w.weight"), "sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    shares = targets(sources, budget, max_repeats).withColumnRenamed("source", "source_")
    timed = stored(queue.join(shares, F.col("source").eqNullSafe(F.col("source_"))).withColumn(
        "spent", F.col("total_before") - F.col("source_start") + F.col("size"))
        .select("doc_id", "source", "size", "turn", "spent", "source_size", "target"), "timed")

    def finish(repeat):
        return (repeat * F.col("source_size") + F.col("spent")) / F.greatest(F.col("target"), F.lit(1e-9))

    passes = timed.select("doc_id", "turn", "size", F.explode(
        F.array(*[finish(F.lit(i)) for i in range(max_repeats)])).alias("finish"))
    order = running_total(passes, [F.col("finish"), F.col("turn"), F.col("doc_id")], "size", "passes")
    # The place in the global order where the budget is used up.
    end = order.filter(F.col("total_before") + F.col("size") <= budget).agg(
        F.max(F.struct("finish", "turn", "doc_id"))).first()[0]
    if end is None:
        return timed.withColumn("copies", F.lit(0)).drop("turn", "spent")
    last = F.struct(F.lit(end[0]), F.lit(end[1]).cast("long"), F.lit(end[2]).cast(rows.schema["doc_id"].dataType))
    copies = sum((F.when(F.struct(finish(F.lit(i)), F.col("turn"), F.col("doc_id")) <= last, 1).otherwise(0)
                  for i in range(max_repeats)), F.lit(0))
    return timed.withColumn("copies", copies).drop("turn", "spent")


def cycled_weights(rows: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """A row (source, weight) for each source: the weights of ``cycle`` in turn, sources by code point, null last."""
    names = rows.select("source").distinct().withColumn("one", F.lit(1).cast("long"))
    ranked = running_total(names, [F.col("source").asc_nulls_last()], "one", "names")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, cycle)), (
        F.col("total_before") % len(cycle) + 1).cast("int")).alias("weight"))


def sized(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of each document."""
    return stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size")), "sizes")


def mixed_documents(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), budget: int | None = None,
                    doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; columns unchanged."""
    rows = sized(docs, doc_id, text, source)
    n, key = free_name(docs, "copies"), free_name(docs, "copied_id")
    copies = (take(rows, cycled_weights(rows, cycle), budget).groupBy("doc_id").agg(F.max("copies").alias(n))
              .filter(F.col(n) > 0).withColumnRenamed("doc_id", key))
    # Neither side is bounded, so they meet in a shuffle at any size; only the small rows are held in memory.
    return (docs.join(copies.hint("shuffle_hash"), F.col(doc_id).eqNullSafe(F.col(key)))
            .withColumn(n, F.explode(F.sequence(F.lit(1), F.col(n)))).select(*[F.col(f"`{c}`") for c in docs.columns]))
