"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are put into tiles by their number of set bits. Two tiles are
compared with exclusive-or and bit counts, unless their bit counts differ by more than the
radius: then no pair in them can be close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.components import connected_components, merge_labels
from promolens.llm.store import stored
from promolens.llm.words import folded_words

HASH_SEED = 42
HASH_BLOCK = 1 << 16
ROWS_AT_ONCE = 16


def simhash(text: str | None, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the word shingles.

    A text with fewer words than a shingle is one shingle; one without words has 0.
    """
    words = folded_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASH_BLOCK):
        votes += np.unpackbits(hashes[i : i + HASH_BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the fingerprint of its text, as a signed 64-bit integer."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((simhash(t, shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "fingerprint": prints.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, fingerprint long")


def close_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two tiles within `radius` bits, as pairs (a, b).

    Each group found is a star around its smallest member: the groups are those of all close
    pairs, without listing the pairs.
    """
    same = left is right
    nodes = left if same else np.concatenate([left, right])
    shift = 0 if same else len(left)
    labels = np.arange(len(nodes))
    for i in range(0, len(left), ROWS_AT_ONCE):
        a, b = np.nonzero(np.bitwise_count(left[i : i + ROWS_AT_ONCE, None] ^ right[None, :]) <= radius)
        labels = merge_labels(labels, a + i, b + shift)
    moved = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[moved], nodes[labels[moved]]


def tiles_of(prints: DataFrame, tile_rows: int, radius: int) -> DataFrame:
    """Rows (cell, fingerprints): each cell holds one tile, or two that may have close pairs.

    The number of fingerprints at each of the 65 bit counts fixes the tiles: a common
    count is dealt into several tiles by hash, none takes over about `tile_rows` rows.
    """
    counts = dict(prints.groupBy("bits").count().collect())
    many = [-(-counts.get(bits, 0) // tile_rows) for bits in range(65)]
    first = [sum(many[:bits]) for bits in range(66)]

    def by_bits(values: list[int]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("bits"))

    tile = by_bits(first) + F.pmod(F.xxhash64("fingerprint"), by_bits(many)).cast("int")
    packed = prints.groupBy(tile.alias("tile"), "bits").agg(F.collect_list("fingerprint").alias("prints"))
    lowest = by_bits([first[max(0, bits - radius)] for bits in range(65)])
    highest = by_bits([first[min(65, bits + radius + 1)] - 1 for bits in range(65)])
    near = packed.select("tile", "prints", F.explode(F.sequence(lowest, highest)).alias("other"))
    return near.select(F.concat_ws("-", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"), "prints")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, tile_rows: int = 16384) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every document.

    component_id is the smallest doc_id reachable over links of at most `radius` differing
    bits. Equal fingerprints are one node, so copies add no pairs. Null and empty texts
    have fingerprint 0 and link like any other; an empty table gives no rows.
    """
    marked = stored(with_fingerprints(docs, shingle))
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).withColumn("bits", F.bit_count("fingerprint").cast("int")))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        tiles = [np.asarray(p, np.int64).view(np.uint64) for p in cell["prints"]]
        a, b = close_links(tiles[0], tiles[-1], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = tiles_of(prints, tile_rows, radius).groupBy("cell").applyInPandas(compare, "a long, b long")
    groups = connected_components(links)
    lowest = groups.join(prints, groups["node"] == prints["fingerprint"]).groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(lowest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    found = prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(found, "fingerprint").select("doc_id", digits, "component_id")
