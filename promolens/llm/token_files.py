"""Token ids of a corpus as ORC files that readers can prune and split.

Each file holds documents in ascending doc_id order. ORC keeps the ids run-length
encoded in stripes that tasks read apart, with row indexes and a Bloom filter on doc_id,
so that a lookup of some documents skips the other stripes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.llm.token_ids import encoder, id_lists

FILE_SCHEMA = "doc_id long, start_in_file long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, keeps_spaces: bool = False, stripe_bytes: int = 64 << 20) -> None:
    """Write the ids of every text, each followed by `end_id`, to ORC files under `path`.

    A null text has the end id alone. Null doc_ids come first; rows that repeat a doc_id are
    all written, by text. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, start = encoder(tokenizer, end_id, keeps_spaces), 0
        for batch in batches:
            packed = [ids(t.as_py()) for t in batch["text"]]
            sizes = np.array([len(p) // 4 for p in packed], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(starts), pa.array(sizes), id_lists(packed)], ["doc_id", "start_in_file", "n_tokens", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(encode, FILE_SCHEMA).withColumn("file_no", F.spark_partition_id())
    options = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000", "orc.stripe.size": str(stripe_bytes), "compression": "zstd"}
    files.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of each document.

    The files' totals, one row each, come from two columns alone; the ids are not read for them.
    """
    files = spark.read.schema(f"{FILE_SCHEMA}, file_no int").orc(path)
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("file_no", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    return files.join(F.broadcast(starts), "file_no").select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "tokens")
