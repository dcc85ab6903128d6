"""Pack token sequences so that every window holds the sources in target proportions.

Each source is a queue of its documents. As in deficit round-robin, a source earns credit
at its target share with every token packed, and a piece of at most `quantum` tokens leaves
its queue once the credit covers it. What a source is owed at the end of a window carries
over to the next. The moment at which a piece is covered is its place in the queue divided
by the share, so all pieces are ordered at once by that value, over all partitions, and
no machine walks through the windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.store import small_side, stored
from promolens.llm.token_ids import encoder, id_lists


def with_tokens(docs: DataFrame, tokenizer: str, end_id: int, packed: bool) -> DataFrame:
    """row (a number per row), doc_id, source, doc_tokens and tokens; null texts have the end id alone."""
    kind = "binary" if packed else "array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer, end_id, keeps_spaces=True)
        for batch in batches:
            texts = [ids(t.as_py()) for t in batch["text"]]
            sizes = pa.array([len(p) // 4 for p in texts], pa.int64())
            tokens = pa.array(texts, pa.binary()) if packed else id_lists(texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], sizes, tokens], ["doc_id", "source", "doc_tokens", "tokens"])

    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    encoded = docs.select("doc_id", source, "text").mapInArrow(encode, f"doc_id long, source string, doc_tokens long, tokens {kind}")
    return stored(encoded.withColumn("row", F.monotonically_increasing_id()))


def with_place(rows: DataFrame, order: list[str], size: str, place: str) -> DataFrame:
    """Add to each row the sum of `size` over all rows that sort before it.

    Each task adds up one range of rows; the ranges before it, one row each, give its start.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            ends = total + np.cumsum(batch[size].to_numpy(), dtype=np.int64)
            yield batch.append_column(place, pa.array(ends - batch[size].to_numpy()))
            total = int(ends[-1]) if len(ends) else total

    schema = ", ".join(f"{c} {t}" for c, t in rows.dtypes) + f", {place} long"
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = stored(ordered.mapInArrow(add_up, schema).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = summed.groupBy("range").agg(F.sum(size).alias("total"))
    starts = totals.select("range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    return summed.join(F.broadcast(starts), "range").select(*rows.columns, (F.col(place) + F.col("start")).alias(place))


def share_of(source: Column, shares: dict[str, float] | None, tokens: Column) -> Column:
    """The target share of a source; by default its part of the corpus, so that all sources last to the end."""
    if shares is None:
        return tokens.cast("double")
    listed = F.create_map(*(F.lit(x) for item in shares.items() for x in item))
    return F.coalesce(listed[source], F.lit(min(shares.values()))).cast("double")


def plan_pieces(lengths: DataFrame, window: int, shares: dict[str, float] | None, quantum: int) -> DataFrame:
    """row, at, length, sequence_id and offset of each piece; `lengths` has row, doc_id, source and doc_tokens.

    `at` counts the tokens before the piece when all queues stand one after the other.
    """
    queued = with_place(lengths, ["source", "doc_id", "row"], "doc_tokens", "queued")
    queues = queued.groupBy("source").agg(F.min("queued").alias("first"), F.sum("doc_tokens").alias("total"))
    queues = small_side(stored(queues.select("source", "first", share_of(F.col("source"), shares, F.col("total")).alias("share"))))
    end = F.col("queued") + F.col("doc_tokens")
    starts = F.explode(F.sequence("queued", end - 1, F.lit(quantum).cast("long"))).alias("at")
    pieces = queued.join(queues, "source").select("row", "first", "share", end.alias("end"), starts)
    size = F.least(F.lit(quantum), F.col("end") - F.col("at")).cast("int").alias("length")
    pieces = pieces.select("row", "at", size, ((F.col("at") + size - F.col("first")) / F.col("share")).alias("due"))
    placed = with_place(pieces, ["due", "at"], "length", "place")
    last = F.col("place") + F.col("length") - 1
    cut = placed.select("row", "at", "place", last.alias("last"), F.explode(F.sequence(F.floor(F.col("place") / window), F.floor(last / window))).alias("sequence_id"))
    start = F.greatest("place", F.col("sequence_id") * window)
    stop = F.least(F.col("last") + 1, (F.col("sequence_id") + 1) * window)
    cut = cut.select("sequence_id", "row", (F.col("at") + start - F.col("place")).alias("at"), (stop - start).alias("length"))
    merged = cut.repartition("sequence_id").groupBy("sequence_id", "row").agg(F.min("at").alias("at"), F.sum("length").alias("length"))
    before = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return merged.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_mixture(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048, shares: dict[str, float] | None = None, quantum: int = 128, packed: bool = False) -> DataFrame:
    """Pieces of documents with their place in sequences of `window` tokens.

    Columns: doc_id, source, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and tokens, a list of ids or, if
    `packed`, the ids as little-endian 32-bit integers. Every id of every
    document lies in one piece; only the last sequence is not full. In each window a
    source misses its share by less than `quantum` tokens for each source present. With
    `shares`, a source that runs out leaves its part to the others; a source not listed
    gets the smallest share. A null source is a source of its own (''); an empty table
    gives no pieces.
    """
    encoded = with_tokens(docs, tokenizer, end_id, packed)
    pieces = plan_pieces(encoded.select("row", "doc_id", "source", "doc_tokens"), window, shares, quantum)
    by_row = pieces.groupBy("row").agg(F.min("at").alias("first"), F.collect_list(F.struct("at", "length", "sequence_id", "offset")).alias("pieces"))

    def content(piece: Column) -> Column:
        start = piece["at"] - F.col("first")
        cut, unit = (F.substring, 4) if packed else (F.slice, 1)
        tokens = cut("tokens", (unit * start + 1).cast("int"), (unit * piece["length"]).cast("int"))
        return F.struct(start.alias("start"), *(piece[c].alias(c) for c in ("length", "sequence_id", "offset")), tokens.alias("tokens"))

    cut = encoded.join(by_row, "row").select("doc_id", "source", "doc_tokens", F.explode(F.transform("pieces", content)).alias("piece"))
    return cut.select("doc_id", "source", "doc_tokens", "piece.*")
