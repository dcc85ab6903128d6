"""Ranked search for words, pruned by bit-sliced Bloom signatures.

The index keeps the distinct terms of each document with their counts, and for every block
of documents a signature: one bitmap over the documents of the block for each hashed bit.
The bitmaps of a term's bits, combined by AND, tell which documents may hold the term, and
those of its higher levels how often at most. Documents that do hold it are never missed,
so the weighted sum over a query's terms bounds every score from above. Documents whose
bound reaches the last place of the ranking so far are scored exactly; all others are
proven to lie below it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.store import running_sums, small_side, stored
from promolens.llm.words import FOLD

#: ASCII letters, in lower case, and digits stay; other ASCII characters end a term.
TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in FOLD)
#: A term is entered once for each of these counts that it reaches in a document.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 8, 12, 20, 40, 100])
#: Least bits of a signature for each entry, and bits that each entry sets.
ENTRY_BITS, HASHES = 16, 6
BLOCK_DOCS, BLOCK_BITS = 1024, 1 << 25
#: How many queries are searched for in one pass.
QUERIES = 1000
#: Most pairs of a query and a document that are sent whole to every task.
BROADCAST_PAIRS = 1_000_000


def terms_of(text: str | None) -> Counter[bytes]:
    return Counter((text or "").encode("utf-8", "surrogatepass").translate(TERMS).split())


def count_terms(docs: DataFrame, key: str) -> DataFrame:
    """row (a number per row), the key, n_terms, terms and counts of each text, stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms_of(t.as_py()) for t in batch["text"]]
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            terms = pa.array([t for terms in found for t in terms], pa.binary()).cast(pa.string())
            counts = pa.array([n for terms in found for n in terms.values()], pa.int32())
            sizes = pa.array([terms.total() for terms in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[key], sizes, pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, counts)], [key, "n_terms", "terms", "counts"])

    kind = dict(docs.dtypes)[key]
    counted = docs.select(key, "text").mapInArrow(count, f"{key} {kind}, n_terms long, terms array<string>, counts array<int>")
    return stored(counted.withColumn("row", F.monotonically_increasing_id()))


def places(codes: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """The bits, one row for each hash, that terms with these hash codes set on a level."""
    mixed = codes.astype(np.uint64) + np.atleast_1d(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    steps = np.arange(HASHES, dtype=np.uint64)[:, None]
    return (((mixed >> np.uint64(33)) + steps * (mixed & np.uint64(0xFFFFFFFF) | np.uint64(1))) % np.uint64(bits)).astype(np.int64)


def signatures(counted: DataFrame) -> DataFrame:
    """Bitmaps of blocks of documents with a similar number of entries, stored.

    `rows` and `sizes` describe the documents of a block; `slices` holds a bitmap over them
    for each of its `bits`. A block has up to BLOCK_DOCS documents, fewer if they are long.
    """

    def build(waiting: list[tuple], bits: int) -> pa.RecordBatch:
        rows, sizes, codes, levels = zip(*waiting)
        held = np.zeros((bits, -(-len(rows) // 8) * 8), bool)
        owner = np.repeat(np.arange(len(rows)), [len(c) for c in codes])
        held[places(np.concatenate(codes), np.concatenate(levels), bits), owner] = True
        return pa.RecordBatch.from_pydict({"rows": [rows], "sizes": [sizes], "bits": [bits], "slices": [np.packbits(held, axis=1).tobytes()]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)
        for batch in batches:
            ends = batch["codes"].offsets.to_numpy()
            codes, counts = (batch[c].flatten().to_numpy() for c in ("codes", "counts"))
            reached = np.searchsorted(LEVELS, counts, side="right")
            for row, size, a, b in zip(batch["row"].to_pylist(), batch["n_terms"].to_pylist(), ends - ends[0], ends[1:] - ends[0]):
                repeats = reached[a:b]
                levels = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                bits = min(64 << max(0, (len(levels) * ENTRY_BITS - 1).bit_length() - 6), BLOCK_BITS // 8)
                waiting[bits].append((row, size, np.repeat(codes[a:b], repeats), levels.astype(np.uint8)))
                if len(waiting[bits]) >= min(BLOCK_DOCS, BLOCK_BITS // bits):
                    yield build(waiting.pop(bits), bits)
        for bits, rest in waiting.items():
            yield build(rest, bits)

    codes = F.transform("terms", lambda t: F.xxhash64(t)).alias("codes")
    some = counted.where("n_terms > 0").select("row", "n_terms", codes, "counts")
    return stored(some.mapInArrow(gather, "rows array<long>, sizes array<long>, bits long, slices binary"))


@dataclass
class Queries:
    """Some queries with the weights of their terms, as every task gets them."""

    terms: list[str]
    codes: np.ndarray
    weights: np.ndarray
    members: list[np.ndarray]
    scale: tuple[int, int]

    def upper_bounds(self, sizes: np.ndarray, bits: int, slices: bytes) -> Iterator[np.ndarray]:
        """For each query, the highest score that each document of a block may have."""
        bitmaps = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        level = np.zeros((len(self.codes), len(sizes)), np.uint8)
        below = np.uint8(255)
        for k in range(len(LEVELS)):
            below = np.bitwise_and.reduce(bitmaps[places(self.codes, k, bits)], axis=0) & below
            level += np.unpackbits(below, axis=1, count=len(sizes))
        most = np.minimum(np.append(LEVELS - 1, np.iinfo(np.int32).max)[:, None], sizes)
        parts = term_part(most, length_factor(sizes, *self.scale)).astype(float)
        across = np.arange(len(sizes))
        for terms in self.members:
            yield self.weights[terms].astype(float) @ parts[level[terms], across]


def weighted_queries(weights: DataFrame, n_queries: int, scale: tuple[int, int]) -> Queries:
    """Gather the terms of `n_queries` queries from `weights` (query, term, weight and hash code)."""
    rows = weights.toPandas()
    place, terms = rows["term"].factorize()
    codes, values = (rows.drop_duplicates("term")[c].to_numpy(np.int64) for c in ("code", "weight"))
    query = rows["query"].to_numpy()
    return Queries(list(terms), codes, values, [place[query == q] for q in range(n_queries)], scale)


def term_part(count, length):
    """What a term adds to a score for each unit of its weight: less and less for further occurrences."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


def length_factor(size, n_docs: int, n_terms: int):
    """How long a document is against the mean, in percent, drawn half way to 100."""
    return 50 + 50 * size * n_docs // n_terms


def candidates(blocks: DataFrame, queries: Queries, least: np.ndarray, most: int | None = None) -> DataFrame:
    """query, row and bound of all documents with a bound of at least `least[query]` and over 0.

    With `most`, each task keeps only the highest bounds of each query.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for block in batch.to_pylist():
                rows, sizes = np.array(block["rows"]), np.array(block["sizes"])
                found = []
                for query, bounds in enumerate(queries.upper_bounds(sizes, block["bits"], block["slices"])):
                    near = np.flatnonzero((bounds >= least[query]) & (bounds > 0))
                    if most is None:
                        found.append((np.full(len(near), query), rows[near], bounds[near]))
                        continue
                    old_rows, old = best.get(query, (rows[:0], bounds[:0]))
                    both, values = np.append(old_rows, rows[near]), np.append(old, bounds[near])
                    top = np.argsort(-values, kind="stable")[:most]
                    best[query] = both[top], values[top]
                if found:
                    yield as_batch(found)
        if best:
            yield as_batch([(np.full(len(rows), query), rows, bounds) for query, (rows, bounds) in best.items()])

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query", "row", "bound"])

    return blocks.mapInArrow(search, "query long, row long, bound double")


def first_of_each(rows: DataFrame, order: list[Column], most: int) -> DataFrame:
    """The first `most` rows of each query, with their `rank` from 1."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def exact_scores(found: DataFrame, counted: DataFrame, key: str, queries: Queries) -> DataFrame:
    """query, row, key and score of each pair of a query and a document's row in `found`, if over 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(queries.terms)}
        for batch in batches:
            scores = []
            for size, terms, counts, wanted in zip(*(batch[c].to_pylist() for c in ("n_terms", "terms", "counts", "queries"))):
                held = [(place[t], n) for t, n in zip(terms, counts) if t in place]
                at, often = np.array(held, np.int64).reshape(-1, 2).T
                parts = np.zeros(len(place), np.int64)
                parts[at] = queries.weights[at] * term_part(often, length_factor(size, *queries.scale))
                scores.append([int(parts[queries.members[q]].sum()) for q in wanted])
            yield pa.RecordBatch.from_arrays([batch["row"], batch[key], batch["queries"], pa.array(scores, pa.list_(pa.int64()))], ["row", key, "queries", "scores"])

    pairs = stored(found.groupBy("row").agg(F.collect_list("query").alias("queries")))
    if (pairs.agg(F.sum(F.size("queries"))).first()[0] or 0) <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    kind = dict(counted.dtypes)[key]
    scored = counted.join(pairs, "row").select("row", key, "n_terms", "terms", "counts", "queries").mapInArrow(score, f"row long, {key} {kind}, queries array<long>, scores array<long>")
    each = scored.select("row", key, F.explode(F.arrays_zip("queries", "scores")).alias("pair"))
    return each.select(F.col("pair.queries").alias("query"), "row", key, F.col("pair.scores").alias("score")).where("score > 0")


def search(docs: DataFrame, queries: DataFrame, top: int = 50, doc_key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """The `top` documents for each query: query key, rank (from 1), document key and score.

    A term is a run of ASCII letters and digits and of other characters beyond ASCII; only
    A-Z are folded. Rare terms weigh more, further occurrences in a document count less, and
    less so in long documents. Equal scores rank by key, null last.

    Both tables need a column `text`; other columns are ignored. A null or empty text has
    no terms and is never found. Rows that repeat a document's key rank each; exact repeats
    among the queries are answered once. Queries without a hit, and empty tables, give no rows.
    """
    counted = count_terms(docs, doc_key)
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    blocks = signatures(counted)
    texts = queries.select(F.col(query_key).alias("name"), "text").distinct()
    asked = stored(running_sums(count_terms(texts, "name"), ["row"], {"query": F.lit(1).cast("long")}))
    found = [search_part(counted, blocks, (n_docs, n_terms or 1), part, top, doc_key) for part in parts_of(asked)]
    return reduce(DataFrame.union, found).select(F.col("name").alias(query_key), "rank", doc_key, "score")


def parts_of(asked: DataFrame) -> list[DataFrame]:
    """The queries in parts of at most QUERIES; one part if there are none."""
    starts = range(0, max(1, asked.count()), QUERIES)
    return [asked.where(F.col("query").between(a, a + QUERIES - 1)).withColumn("query", F.col("query") - a) for a in starts]


def search_part(counted: DataFrame, blocks: DataFrame, scale: tuple[int, int], asked: DataFrame, top: int, key: str) -> DataFrame:
    """name, rank, key and score of the first documents for some queries."""
    terms = asked.select("query", F.explode("terms").alias("term"))
    known = small_side(stored(terms.select("term").distinct()))
    held = counted.select(F.explode("terms").alias("term")).join(known, "term").groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * scale[0] + 2) / (2 * F.col("df") + 1)))
    weights = stored(terms.join(held, "term").select("query", "term", weight.alias("weight"), F.xxhash64("term").alias("code")))
    wanted = weighted_queries(weights, asked.count(), scale)
    least = np.zeros(len(wanted.members))

    likely = first_of_each(candidates(blocks, wanted, least, top), [F.desc("bound")], top)
    best = first_of_each(exact_scores(likely, counted, key, wanted), [F.desc("score")], top)
    for query, score in best.where(F.col("rank") == top).select("query", "score").collect():
        least[query] = score
    scored = exact_scores(candidates(blocks, wanted, least), counted, key, wanted)
    ranked = first_of_each(scored, [F.desc("score"), F.asc_nulls_last(key), F.asc("row")], top)
    return ranked.join(asked.select("query", "name"), "query").select("name", "rank", key, "score")
