"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order, repeated as often as its
target needs. A document's virtual finish time is the number of words its source has sent
once the document is out, divided by the source's target. All queues are merged by sorting
on that time over all partitions, and the mix ends where the running sum of words reaches
the budget. So any stretch of the mix holds the sources in proportion to their targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.store import running_sums, small_side, stored

WORD = r"[^\x20\x09-\x0D]+"


def between(value: Column, most: Column) -> Column:
    """`value`, but at least 0 and at most `most`."""
    return F.greatest(F.lit(0), F.least(value, most))


def source_targets(queues: DataFrame, weights: Sequence[float], repeats: int, budget: int) -> DataFrame:
    """Add `target` to `queues` (source, source_size): the words each source gives to a mix of `budget` words.

    Sources in code point order, null last, take the weights in turn, again from the first
    after the last. A target is at most `repeats` times its source; what lies above goes to
    the other sources by weight. With the sources sorted by limit over weight, those at
    their limit come first, and running sums tell where they end.
    """
    placed = running_sums(queues.withColumn("absent", F.col("source").isNull()), ["absent", "source"], {"place": F.lit(1).cast("long")})
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(repeats))
    limits = placed.select(*queues.columns, weight.alias("weight"), most.alias("most"), (most / weight).alias("ratio"))
    summed = stored(running_sums(limits, ["ratio"], {"most_before": F.col("most"), "weight_before": F.col("weight")}))
    whole = summed.agg(F.sum("weight")).first()[0] or 1.0
    full = F.col("ratio") * (whole - F.col("weight_before")) <= budget - F.col("most_before")
    at_limit, open_weight = summed.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
    shared = F.col("weight") * ((budget - (at_limit or 0.0)) / (open_weight or 1.0))
    return summed.select(*queues.columns, F.when(full, F.col("most")).otherwise(shared).alias("target"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, budget: int | None = None, seed: int = 0) -> DataFrame:
    """The mix of `budget` words (by default as many as `docs` has), one row for each copy of a document.

    Columns: number (one per row of `docs`), doc_id, source, size (words of the text),
    source_size, target (words its source is to give), copy (from 0), place (words of the
    mix before this copy) and taken. A copy at the end of its source's target or of the
    budget is taken in part; documents that are left out have one row with nothing taken.
    Another `seed` shuffles anew; the same one gives the same mix.

    A null text has no words, a null source is a source of its own, and rows that repeat a
    doc_id count each. An empty table gives an empty mix. Other columns of `docs` are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")))
    queued = stored(running_sums(sized, ["source", "draw", "doc_id", "size"], {"before": F.col("size"), "number": F.lit(1).cast("long")}))
    queues = stored(queued.groupBy("source").agg(F.min("before").alias("first"), F.sum("size").alias("source_size")))
    total = queues.agg(F.sum("source_size")).first()[0] or 0
    budget = total if budget is None else min(budget, repeats * total)
    targets = small_side(source_targets(queues, weights, repeats, budget).withColumnRenamed("source", "of"))
    joined = queued.join(targets, F.col("source").eqNullSafe(F.col("of")))

    start = F.col("before") - F.col("first")
    copies = between(F.ceil((F.col("target") - start) / F.greatest("source_size", F.lit(1))), F.lit(repeats))
    begin = start + F.col("copy") * F.col("source_size")
    sent = joined.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(copies - 1, F.lit(0)))))
    sent = sent.select(
        "number", "doc_id", "source", "size", "source_size", "target", "copy",
        between(F.ceil("target") - begin, F.col("size")).alias("fits"),
        F.when(F.col("target") > 0, (begin + F.col("size")) / F.col("target")).otherwise(0.0).alias("finish"),
    )
    placed = running_sums(sent, ["finish", "number"], {"place": F.col("fits")})
    return placed.withColumn("taken", between(budget - F.col("place"), F.col("fits"))).drop("fits", "finish")
