"""The corpus jobs: each takes (spark, data_dir), runs one operator over a whole table and returns its result."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.byte_shards import balanced_shards
from promolens.llm.lexical_search import search
from promolens.llm.mixture_packing import pack_mixture
from promolens.llm.page_text import extract_page_text
from promolens.llm.personal_data import find_personal_data
from promolens.llm.piece_transducer import encode_pieces
from promolens.llm.quality_rules import judge_documents
from promolens.llm.simhash import near_duplicate_groups
from promolens.llm.source_mixing import mix_documents
from promolens.llm.store import stored
from promolens.llm.suffix_tree_lm import score_documents
from promolens.llm.token_files import read_token_files, write_token_files
from promolens.llm.token_ids import packed_lists
from promolens.llm.vector_duplicates import near_duplicate_vectors
from promolens.llm.whitening import fixed_point, whiten
from promolens.session import checkpoint_dir, data_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_token_crc(rows: DataFrame) -> DataFrame:
    """Replace `tokens` by ids_crc32, the checksum of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(p) for p in packed_lists(batch["tokens"])], pa.int64())
            yield batch.drop_columns(["tokens"]).append_column("ids_crc32", sums)

    schema = ", ".join(f"{c} {t}" for c, t in rows.dtypes if c != "tokens")
    return rows.mapInArrow(digest, f"{schema}, ids_crc32 long")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training: base rules first, then an isolation forest."""
    return judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and describe what the files hold."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid4().hex}"
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return with_token_crc(read_token_files(spark, path))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card, phone and account numbers."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{kind}": count(kind) for kind in ("email", "ip", "card", "phone")}
    return found.withColumns(counts | {"base_sha256": F.sha2(joined_spans(base), 256), "spans": joined_spans(F.col("spans"))})


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 contiguous shards of near equal size in bytes."""
    text = F.coalesce("text", F.lit(""))
    sizes = table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(sizes, ["doc_id"], "size", 16).withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens that mirror the mixture of sources."""
    pieces = pack_mixture(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), packed=True)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a model that learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(table(spark, data_dir, "documents"), held_out)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to SentencePiece ids and decode them again."""
    pieces = encode_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), decoded="decoded")
    return pieces.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.crc32("decoded").alias("decoded_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_page_text(table(spark, data_dir, "pages"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight, as long as the corpus."""
    mix = mix_documents(table(spark, data_dir, "documents"))
    return mix.groupBy("number", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"), F.min("place").alias("first_place")).drop("number")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their first eight principal directions, each scaled to variance 1."""
    codes = table(spark, data_dir, "embeddings").select("vec_id", fixed_point("embedding", 1024, 100_000).alias("vector"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    rows = whiten(codes, 8).select("vec_id", "n", "deviation", "identity_error", values)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item by its words."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
