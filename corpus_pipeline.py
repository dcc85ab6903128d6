"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the `docs` of the next stage. Null texts and sources, repeated
rows and empty tables pass through; the operators' own notes tell how each treats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.jobs import table, tokenizer_file
from promolens.llm.mixture_packing import pack_mixture
from promolens.llm.personal_data import mask_personal_data
from promolens.llm.quality_rules import keep_fit
from promolens.llm.simhash import near_duplicate_groups
from promolens.llm.store import stored


def keep_fit_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_fit(docs, table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates.

    Rows go by a number of their own, so repeated and null doc_ids are kept apart.
    """
    number = "row".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any other name
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(number))
    return rows.join(first, number, "left_semi").select(*docs.columns)


def mask_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens that mirror the mixture of sources."""
    return pack_mixture(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_fit_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", mask_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
