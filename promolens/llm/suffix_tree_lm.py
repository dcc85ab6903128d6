"""Language-model scores from a probabilistic suffix tree over words.

The tree holds contexts of up to `max_context` earlier words. A context is kept only if what
follows it differs enough from what follows its shorter form; a word is then scored in the
longest kept context. A context lists the followers seen at least `min_count` times and
passes the rest of its mass on to its shorter form, down to plain word frequencies. Those
leave a part for words never seen, which a model of their letters divides.

The tree is a Spark table and grows with the corpus. Words and phrases go by 64-bit hashes.
Each phrase has one weight: what it adds to the score of its last word, and what it passes
on as a context. A text's score is the sum of the weights of all phrases in it. Texts look
weights up in groups, each phrase once a group, so that common ones are not sent for every
occurrence.

Most phrases occur once, so they take more room than the texts. Both the phrases to count and
the groups of texts to score are worked through in shares, and what a share shuffled is
removed before the next one starts. Texts are kept as numbers into a list of their group's
words. Keys and their values travel packed, in one row for each range of keys (a bucket)
rather than one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.store import emptied, stored_in_shares

GROUP_WORDS = 1 << 19
SHARES = 8
SHARE_WORDS = 1 << 20
BUCKETS = 48
BUCKET_WORDS = 1 << 22
PHRASE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Packed keys with their counts, probabilities and weights.
VALUES = "bucket long, key binary, n binary, p binary, weight binary, phrase long"


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


#: The end of a text counts as an empty word.
END = word_keys([b""])[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of `texts`, A-Z in lower case, with an empty word at the end of each text, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), "", " "))
    words, edges = lists.flatten(), lists.offsets.to_numpy()
    indented = pc.binary_length(words.take(lists.offsets[:-1])).to_numpy() == 0  # white space before the first word
    mine = np.ones(len(words), bool)
    mine[edges[:-1][indented]] = False
    return words.filter(pa.array(mine)), np.diff(edges) - indented


def with_numbered_words(docs: DataFrame) -> DataFrame:
    """One row for each part, some texts with about GROUP_WORDS words that are all held out or all not.

    part (its number), held_out, doc_id (a list), sizes (words of each text and its END),
    places (of these words in the part's list of words), keys (of that list) and words (that
    list, one a line). All but the first three are packed.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for held_out in (False, True):
                rows = batch.filter(pc.equal(batch["held_out"], held_out))
                if not len(rows):
                    continue
                words, sizes = split_words(rows["text"])
                ends = np.cumsum(sizes)
                edges = [0, *(np.flatnonzero(np.diff((ends - sizes) // GROUP_WORDS)) + 1), len(rows)]
                for a, b in zip(edges, edges[1:]):
                    numbered = words.slice(ends[a] - sizes[a], sizes[a:b].sum()).dictionary_encode()
                    listed = numbered.dictionary.cast(pa.binary()).to_pylist()
                    packed = [sizes[a:b].astype(np.int64), numbered.indices.to_numpy().astype(np.uint32), word_keys(listed)]
                    values = [part, held_out, rows["doc_id"].slice(a, b - a).to_pylist(), *(x.tobytes() for x in packed), b"\n".join(listed)]
                    yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(values, kinds)], names)
                    part += 1

    names = ["part", "held_out", "doc_id", "sizes", "places", "keys", "words"]
    kinds = [pa.int64(), pa.bool_(), pa.list_(pa.int64()), *[pa.binary()] * 4]
    schema = "part long, held_out boolean, doc_id array<long>, sizes binary, places binary, keys binary, words binary"
    return stored_in_shares([docs.select("doc_id", "text", "held_out").mapInArrow(number, schema)])


def count_words(numbered: DataFrame) -> DataFrame:
    """word and n: occurrences in training rows, 0 for words of held-out rows alone. Each training text has one empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held_out, places, words in zip(*(batch[c].to_pylist() for c in ("held_out", "places", "words"))):
                listed = words.split(b"\n")
                n = np.bincount(np.frombuffer(places, np.uint32), minlength=len(listed)) * (not held_out)
                yield pa.RecordBatch.from_arrays([pa.array(listed, pa.binary()), pa.array(n)], ["word", "n"])

    counted = numbered.select("held_out", "places", "words").mapInArrow(count, "word binary, n long")
    return stored_in_shares([counted.groupBy("word").agg(F.sum("n").alias("n"))])


def letter_steps(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of neighbouring bytes in all words, each word between line feeds, and where each word starts."""
    joined = np.frombuffer(b"\n" + b"".join(w + b"\n" for w in words), np.uint8).astype(np.int64)
    return joined[:-1] * 256 + joined[1:], np.cumsum([0, *(len(w) + 1 for w in words)])[:-1]


def letter_model(vocabulary: DataFrame) -> np.ndarray:
    """log10 probability of each byte after another, from the distinct training words; a line feed ends a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(letter_steps(batch["word"].to_pylist())[0], minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["step", "n"])

    counts = np.full(1 << 16, 0.1)
    steps = vocabulary.where("n > 0 and length(word) > 0").select("word").mapInArrow(count, "step long, n long")
    for step, n in steps.groupBy("step").agg(F.sum("n")).collect():
        counts[step] += n
    table = counts.reshape(256, 256)
    return np.log10(table / table.sum(1, keepdims=True)).ravel()


def word_values(vocabulary: DataFrame, tokens: int, kinds: int, buckets: int) -> DataFrame:
    """Packed key, n, p (the probability without context) and weight of every word.

    New words get as much mass as there were distinct words; letters divide it.
    """
    letters = vocabulary.sparkSession.sparkContext.broadcast(letter_model(vocabulary))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            words, n = batch["word"].to_pylist(), batch["n"].to_numpy()
            steps, starts = letter_steps(words)
            spelled = 10 ** np.maximum(np.add.reduceat(letters.value[steps], starts), -300)
            p = (n + (kinds + 1) * spelled) / (tokens + kinds + 1)
            yield packed_buckets(buckets, {"key": word_keys(words), "n": n, "p": p, "weight": np.log10(p)}, phrase=1)

    return stored_in_shares([vocabulary.mapInArrow(value, VALUES)])


def unpacked(column: pa.Array | pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    """The numbers in all values of a packed column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def packed_buckets(buckets: int, columns: dict[str, np.ndarray], **same: int) -> pa.RecordBatch:
    """One row per bucket that is not empty: `bucket`, `columns` packed in the order of the first, which holds keys, and the values of `same`."""
    keys = next(iter(columns.values()))
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys)
        columns = {c: x[order] for c, x in columns.items()}
        keys = keys[order]
    edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
    filled = np.flatnonzero(np.diff(edges))
    packed = [pa.array([x[edges[i] : edges[i + 1]].tobytes() for i in filled], pa.binary()) for x in columns.values()]
    others = [pa.array(np.full(len(filled), x, np.int64)) for x in same.values()]
    return pa.RecordBatch.from_arrays([pa.array(filled), *packed, *others], ["bucket", *columns, *same])


def looked_up(table: pa.Table, wanted: np.ndarray, **columns: type) -> list[np.ndarray]:
    """The values in packed `columns` of `table` for each key in `wanted`, 0 for keys that it does not hold."""
    keys = unpacked(table["key"])
    if not len(keys):
        return [np.zeros(len(wanted), kind) for kind in columns.values()]
    order = np.argsort(keys)
    keys = keys[order]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    held = keys[at] == wanted
    return [np.where(held, unpacked(table[c], kind)[order[at]], kind(0)) for c, kind in columns.items()]


def phrases(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For 2 to `longest` words: places of the last words, and keys of the phrases, of their contexts and of their shorter forms.

    `words` holds whole texts, each with its END, which also stands before the next text; no
    phrase reaches over one.
    """
    whole = np.concatenate(([END], words))
    keys, inside = whole, np.ones(len(whole), bool)
    for length in range(2, longest + 1):
        context, shorter = keys[:-1], keys[1:]
        inside = inside[:-1] & ((whole[length - 2 : -1] != END) | (length == 2))
        keys = context * PHRASE_FACTOR + whole[length - 1 :]
        yield np.flatnonzero(inside) + length - 2, keys[inside], context[inside], shorter[inside]


def words_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the keys of all its words."""
    for batch in batches:
        for part, places, keys in zip(*(batch[c].to_pylist() for c in ("part", "places", "keys"))):
            yield part, np.frombuffer(keys, np.uint64)[np.frombuffer(places, np.uint32)]


def fit_phrases(encoded: DataFrame, shorter: DataFrame, length: int, min_count: int, min_gain: float, buckets: int, shares: int) -> DataFrame:
    """Packed key, n, p and weight of the phrases of `length` words seen at least `min_count` times in training rows.

    `shorter` has the same of the phrases with one word less. A context is kept if its
    followers gain `min_gain` nats over its shorter form; otherwise it passes everything on.
    Rows in which `phrase` is 0 hold the weights of the kept contexts themselves. All
    phrases of a context fall into the same share.
    """

    def fitted(share: int) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, words in words_by_part(batches):
                *_, (_, keys, context, shorter) = phrases(words, length)
                mine = np.flatnonzero(context % np.uint64(shares) == share)
                found, first, n = np.unique(keys[mine], return_index=True, return_counts=True)
                first = mine[first]
                yield packed_buckets(buckets, {"key": found, "context": context[first], "shorter": shorter[first], "n": n.astype(np.uint32)})

        rows = encoded.where("not held_out").select("part", "places", "keys")
        counted = rows.mapInArrow(count, "bucket long, key binary, context binary, shorter binary, n binary")
        often = counted.groupBy("bucket").applyInArrow(add, "bucket long, shorter binary, key binary, context binary, n binary")
        usual = often.groupBy("bucket").cogroup(known.select("bucket", "key", "p").groupBy("bucket")).applyInArrow(compare, "bucket long, context binary, key binary, n binary, usual binary")
        return usual.groupBy("bucket").cogroup(known.select("bucket", "key", "n").groupBy("bucket")).applyInArrow(fit, VALUES)

    def add(group: pa.Table) -> pa.Table:
        keys, first, place = np.unique(unpacked(group["key"]), return_index=True, return_inverse=True)
        n = np.bincount(place, unpacked(group["n"], np.uint32), len(keys)).astype(np.int64)
        often = n >= min_count
        shorter, context = (unpacked(group[c])[first[often]] for c in ("shorter", "context"))
        return pa.Table.from_batches([packed_buckets(buckets, {"shorter": shorter, "key": keys[often], "context": context, "n": n[often]})])

    def compare(group: pa.Table, known: pa.Table) -> pa.Table:
        (usual,) = looked_up(known, unpacked(group["shorter"]), p=np.float64)
        columns = {"context": unpacked(group["context"]), "key": unpacked(group["key"]), "n": unpacked(group["n"], np.int64), "usual": usual}
        return pa.Table.from_batches([packed_buckets(buckets, columns)])

    def fit(group: pa.Table, known: pa.Table) -> pa.Table:
        n, usual = unpacked(group["n"], np.int64), unpacked(group["usual"], np.float64)
        contexts, at = np.unique(unpacked(group["context"]), return_inverse=True)
        (seen,) = looked_up(known, contexts, n=np.int64)
        kinds, others = np.bincount(at, minlength=len(contexts)) + 1, seen - np.bincount(at, n, len(contexts))
        usually_left = np.maximum(1 - np.bincount(at, usual, len(contexts)), 1e-12)
        leave = np.maximum((others + kinds * usually_left) / (seen + kinds), 1e-12) / usually_left
        own = (n + kinds[at] * usual) / (seen + kinds)[at]
        kept = np.bincount(at, n * np.log(own / usual), len(contexts)) + others * np.log(leave) >= min_gain
        followers = {"key": unpacked(group["key"]), "n": n, "p": np.where(kept[at], own, usual), "weight": np.where(kept[at], np.log10(own / usual / leave[at]), 0.0)}
        none = np.zeros(kept.sum())
        passed_on = {"key": contexts[kept], "n": none.astype(np.int64), "p": none, "weight": np.log10(leave[kept])}
        return pa.Table.from_batches([packed_buckets(buckets, followers, phrase=1), packed_buckets(buckets, passed_on, phrase=0)])

    known = shorter.where("phrase = 1")
    return stored_in_shares([fitted(share) for share in range(shares)])


def packed_weights(words: DataFrame, fitted: list[DataFrame], buckets: int) -> DataFrame:
    """One row per bucket: its keys in ascending order with their summed `weight`, and `n` if they are words, all packed."""

    def pack(group: pa.Table) -> pa.Table:
        keys, place = np.unique(unpacked(group["key"]), return_inverse=True)
        n = [np.frombuffer(x, np.int64) if x else np.zeros(len(k) // 8) for x, k in zip(group["n"].to_pylist(), group["key"].to_pylist())]
        sums = [np.bincount(place, x, len(keys)) for x in (np.concatenate(n), unpacked(group["weight"], np.float64))]
        adds = (sums[0] != 0) | (sums[1] != 0)
        return pa.Table.from_batches([packed_buckets(buckets, {"key": keys[adds], "n": sums[0][adds].astype(np.int64), "weight": sums[1][adds]})])

    weights = words.select("bucket", "key", "n", "weight")
    for more in fitted:
        weights = weights.union(more.select("bucket", "key", F.lit(None).cast("binary"), "weight"))
    return stored_in_shares([weights.groupBy("bucket").applyInArrow(pack, "bucket long, key binary, n binary, weight binary")])


def add_up(texts: DataFrame, weights: DataFrame, longest: int, buckets: int) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, base (sum of log10 of the word counts plus 0.1) and score of each text."""

    def keys_of(words: np.ndarray) -> np.ndarray:
        keys = np.sort(np.concatenate([words, *(found for _, found, _, _ in phrases(words, longest))]))
        return keys[np.concatenate(([True], keys[1:] != keys[:-1]))]

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in words_by_part(batches):
            yield packed_buckets(buckets, {"key": keys_of(words)}, part=part)

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        values = looked_up(known, unpacked(asked["key"]), n=np.int64, weight=np.float64)
        edges = np.cumsum([0, *(len(x) // 8 for x in asked["key"].to_pylist())])
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in values]
        return pa.Table.from_arrays([asked["part"], asked["bucket"], *packed], ["part", "bucket", "n", "weight"])

    def total(group: pa.Table, found: pa.Table) -> pa.Table:
        """The values found stand in the order of the keys asked for, bucket after bucket."""
        found = found.sort_by("bucket")
        n, weight = unpacked(found["n"], np.int64), unpacked(found["weight"], np.float64)
        ((_, words),) = words_by_part(group.to_batches())
        sizes, known = unpacked(group["sizes"], np.int64), keys_of(words)
        text = np.repeat(np.arange(len(sizes)), sizes)
        listed = np.searchsorted(known, unpacked(group["keys"]))
        at = listed[unpacked(group["places"], np.uint32)]
        sums = [np.bincount(text, x, len(sizes)) for x in (n[at] > 0, np.log10(n[at] + 0.1), weight[at])]
        for places, keys, _, _ in phrases(words, longest):
            sums[2] += np.bincount(text[places], weight[np.searchsorted(known, keys)], len(sizes))
        held_out = pa.array(np.full(len(sizes), group["held_out"][0].as_py()))
        columns = [pc.list_flatten(group["doc_id"]), held_out, pa.array(sizes), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])]
        return pa.Table.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])

    asked = texts.select("part", "places", "keys").mapInArrow(wanted, "bucket long, key binary, part long")
    found = asked.groupBy("bucket").cogroup(weights.groupBy("bucket")).applyInArrow(look_up, "part long, bucket long, n binary, weight binary")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(total, schema)


def score_documents(docs: DataFrame, held_out: Column, max_context: int = 2, min_count: int = 2, min_gain: float = 10.0) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Both models learn from the rows for which `held_out` is not true. base_score adds up
    single-token frequencies with 0.1 added to each count, and takes all words never seen in
    training as one symbol; score is the tree's, which tells such words apart by their
    letters. Both are log10 probabilities of the whole text and its end. A null text has the
    end alone; rows that repeat a doc_id are scored one by one; an empty table gives no rows.
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    numbered = with_numbered_words(marked)
    vocabulary = count_words(numbered)
    encoded = stored_in_shares([numbered.drop("words")])
    emptied(numbered)
    tokens, kinds = (x or 0 for x in vocabulary.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())
    shares, buckets = min(SHARES, 1 + tokens // SHARE_WORDS), BUCKETS + tokens // BUCKET_WORDS

    words = word_values(vocabulary, tokens, kinds, buckets)
    emptied(vocabulary)
    fitted = [words]
    for length in range(2, max_context + 2):
        fitted.append(fit_phrases(encoded, fitted[-1], length, min_count, min_gain, buckets, shares))
    weights = packed_weights(words, fitted[1:], buckets)
    for table in fitted:
        emptied(table)
    share = F.pmod(F.xxhash64("part"), F.lit(shares))
    sums = stored_in_shares([add_up(encoded.where(share == i), weights, max_context + 1, buckets) for i in range(shares)])
    scale = log10(tokens + 0.1 * (kinds + 1))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score",
    )
