"""The corpus operators against plain versions, on small rows made up for these tests.

The rows hold nulls, empty and very long texts, repeated rows and extra columns. All
addresses and numbers in them are invented.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from math import log10

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolens.llm import vector_duplicates
from promolens.llm import suffix_tree_lm
from promolens.llm.byte_shards import balanced_shards
from promolens.llm.components import connected_components
from promolens.llm.mixture_packing import pack_mixture
from promolens.llm.page_text import extract_page_text, visible_text
from promolens.llm.personal_data import find_personal_data, mask_personal_data
from promolens.llm.piece_transducer import decode_pieces, encode_pieces
from promolens.llm.quality_rules import judge_documents, keep_fit, separation
from promolens.llm.simhash import near_duplicate_groups
from promolens.llm.suffix_tree_lm import score_documents
from promolens.llm.token_files import read_token_files, write_token_files
from promolens.llm.vector_duplicates import near_duplicate_vectors
from promolens.llm.words import folded_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string, start string"
WORDS = "the river runs over old stones and nobody counts how many birds cross it before the first snow of winter falls on quiet fields".split()


def story(seed: int, size: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, size)) + ".\nSo it ends."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    near = story(1, 300)
    odd = [None, "", " \n\t ", "x", "one two", "Café Ünï  ☃\xa0x²3 it's　 end", "a" * 30000 + " " + "7" * 30000, "12.34.56.78 " * 900]
    private = ["write to ann.b@mail.example.com now", "call +1 (017) 555-7713 or +12", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "at 10.0.0.255 and 10.0.0.256", "a@b.c_d@e.fg"]
    junk = [" ".join(w + "###" for w in story(i, 120).split()) for i in range(8)]
    return odd + private + junk + [near, near, near.replace("river", "stream", 1)] + [story(i, 40 + 9 * i) for i in range(2, 40)] + ["again and again " * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_and_verdicts(spark, docs, texts, empty):
    labels = spark.createDataFrame([(i, 0 if 13 <= i < 21 else 1) for i in range(13, len(texts) - 1)] + [(3, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in judge_documents(docs, labels).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain.quality_counts(text)
        assert not (r.base_failed and r.kept)
    assert not any(found[i].kept for i in range(13, 21))
    good = [found[i] for i in range(24, len(texts) - 1) if not found[i].base_failed]
    assert sum(r.kept for r in good) >= 0.9 * len(good), [(r.anomaly, r.threshold) for r in good]
    assert {r["doc_id"] for r in keep_fit(docs, labels).collect()} == {i for i, r in found.items() if r.kept}
    assert judge_documents(empty, labels).count() == 0


def test_junk_of_kinds_without_labels_is_dropped(spark):
    # Junk made up for this test: only the kind with symbols is labelled.
    good = [story(i, 120) for i in range(300)]
    symbols = [" ".join(w + "###" for w in story(i, 120).split()) for i in range(400, 408)]
    digits = [" ".join(w + "48151" for w in story(i, 120).split()) for i in range(500, 504)]
    marks = [" ".join(w + "?!;" for w in story(i, 120).split()) for i in range(600, 604)]
    rows = spark.createDataFrame(list(enumerate(good + symbols + digits + marks)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(200, 308)], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_documents(rows, labels).where("kept").collect()}
    assert not kept & set(range(300, 316)) and len(kept) >= 270


def test_statistics_that_labels_do_not_need_are_split_too():
    rows = np.random.default_rng(8).random((400, 3))
    weights = separation(rows, rows[:, 0] > 0.5)
    assert weights[0] == 1 and weights.min() >= 0.2


def test_token_files_round_trip(spark, docs, texts, empty, scratch):
    path = tokenizer("word_bpe_49k.json")
    write_token_files(docs, f"{scratch}/ids", path)
    whole, start = Tokenizer.from_file(path), 0
    for r in read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.tokens) == (start, len(ids), ids)
        start += len(ids)
    write_token_files(empty, f"{scratch}/none", path)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_token_once(docs, texts, empty):
    path = tokenizer("byte_bpe_50k.json")
    pieces = pack_mixture(docs, path, window=256, quantum=16).collect()
    whole, found, places = Tokenizer.from_file(path), {}, Counter()
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(found.setdefault(p.doc_id, [])) and len(p.tokens) == p.length
        found[p.doc_id] += p.tokens
        places.update((p.sequence_id, p.offset + k) for k in range(p.length))
    assert found == {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert set(places) == {divmod(k, 256) for k in range(sum(map(len, found.values())))}
    full = max(p.sequence_id for p in pieces)
    total = Counter()
    for p in pieces:
        total[p.source] += p.length
    for window in range(full):
        held = Counter()
        for p in pieces:
            held[p.source] += p.length * (p.sequence_id == window)
        assert all(abs(held[s] - 256 * n / total.total()) <= 2 * 16 * len(total) for s, n in total.items())
    assert pack_mixture(empty, path).count() == 0


def test_near_duplicates_are_exact_components(docs, texts, empty):
    prints = {i: plain.fingerprint(t) for i, t in enumerate(texts)}
    wanted = plain.components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    for tile_rows in (16384, 3):
        found = {r.doc_id: r for r in near_duplicate_groups(docs, tile_rows=tile_rows).collect()}
        assert {i: r.component_id for i, r in found.items()} == wanted
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_paths_and_stars(spark):
    rng = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(int(a), int(b)) for a, b in rng.integers(200, 260, (40, 2))] + [(None, 3), (7, 7)]
    linked = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    nodes = sorted({x for a, b in links if a is not None and a != b for x in (a, b)})
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == plain.components(nodes, lambda a, b: (a, b) in linked)


def test_personal_data_spans_and_masks(spark, docs, texts, empty):
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i] if s.base] == plain.personal_spans(text)
    more = spark.createDataFrame([("IBAN GB82 WEST 1234 5698 7654 32 here",), ("GB83WEST12345698765432",), ("credit card 378282246310005",), ("part 378282246310005",), (None,)], "text string")
    assert [[s.kind for s in r.spans] for r in find_personal_data(more).collect()] == [["iban"], [], ["card"], [], []]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[8] == "write to [EMAIL] now" and masked[10] == "card [CARD], not 4111 1111 1111 1112" and masked[0] is None
    assert all(masked[i] == t for i, t in enumerate(texts) if not found[i])
    assert find_personal_data(empty).count() == 0


def test_context_words_reach_over_other_numbers(spark):
    # Made-up lists of the card numbers that payment services publish for tests.
    texts = ["Credit card: 378282246310005, 371449635398431", "cards 378282246310005", "378282246310005, 371449635398431 (amex)", "card " + "x" * 40 + " 378282246310005"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [len(r.spans) for r in find_personal_data(rows).collect()] == [2, 1, 2, 0]
    assert [r.text for r in mask_personal_data(rows).collect()][:3] == ["Credit card: [CARD], [CARD]", "cards [CARD]", "[CARD], [CARD] (amex)"]


def test_scores_are_log_probabilities(docs, texts, empty):
    words = {i: [*plain.WORD.findall((t or "").translate(plain.FOLD)), None] for i, t in enumerate(texts)}
    held = {i for i in words if i % 4 == 0}
    counts = Counter(w for i in words if i not in held for w in words[i])
    found = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 4 == 0).collect()}
    for i, r in found.items():
        base = sum(log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in words[i])
        assert r.base_score == pytest.approx(base) and r.score < 0 and r.held_out == (i in held)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), sum(w in counts for w in words[i]), counts.total())
    assert sum(found[i].score for i in held) > sum(found[i].base_score for i in held)
    assert score_documents(empty, F.lit(False)).count() == 0


def test_phrases_count_however_large_the_corpus(spark):
    rng = np.random.default_rng(4)
    filler = [" ".join(f"w{k}" for k in rng.integers(0, 3000, 3000)) for _ in range(100)]
    phrase = [f"w{i} w{i + 1} copper lantern w{i + 2}" for i in range(12)]
    asked = ["copper lantern", "lantern copper"]
    rows = list(enumerate(filler + phrase + asked))
    found = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 112).collect()}
    assert found[112] > found[113] + 2


def test_scores_do_not_depend_on_the_shares_that_bound_the_disk(spark, monkeypatch):
    texts = spark.createDataFrame([(i, story(i, 300)) for i in range(60)], "doc_id long, text string").repartition(6, "doc_id")
    whole = {r.doc_id: r for r in score_documents(texts, F.col("doc_id") >= 50).collect()}
    monkeypatch.setattr(suffix_tree_lm, "SHARE_WORDS", 1000)
    shared = {r.doc_id: r for r in score_documents(texts, F.col("doc_id") >= 50).collect()}
    assert len(shared) == 60
    for i, r in shared.items():
        assert r.score == pytest.approx(whole[i].score) and (r.n_tokens, r.n_known) == (whole[i].n_tokens, whole[i].n_known)


def test_texts_to_score_are_kept_in_half_the_room_of_their_word_keys(docs, texts):
    kept = {}
    for r in suffix_tree_lm.with_numbered_words(docs.withColumn("held_out", F.col("doc_id") % 4 == 0)).collect():
        words, places, sizes = r.words.split(b"\n"), np.frombuffer(r.places, np.uint32), np.frombuffer(r.sizes, np.int64)
        assert len(places) == sizes.sum() and len(r.keys) == 8 * len(words) == 8 * len(set(words))
        for i, text in zip(r.doc_id, np.split(places, np.cumsum(sizes)[:-1])):
            assert r.held_out == (i % 4 == 0)
            kept[i] = [words[k] for k in text]
    assert kept == {i: [*folded_words(t), b""] for i, t in enumerate(texts)}


def test_new_words_share_their_mass(spark):
    gibberish = "qxzv kkjq wvvx zzqp xjxj vqkz"  # made up for this test
    rows = [(i, story(i, 200)) for i in range(40)] + [(100, story(99, 6)), (101, gibberish)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert found[101].score / found[101].n_tokens < found[100].score / found[100].n_tokens - 1


def test_shards_are_balanced_and_gapless(docs, texts, empty):
    sized = docs.select("doc_id", F.octet_length("text").alias("size"))
    rows = sorted(balanced_shards(sized, ["doc_id"], "size", 4).collect())
    total = sum(r.size or 0 for r in rows)
    largest = max(r.size or 0 for r in rows)
    for shard in range(4):
        mine = [r for r in rows if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r.size or 0 for r in mine) - total / 4) <= largest
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert balanced_shards(sized.where("doc_id < 0"), ["doc_id"], "size", 4).count() == 0


def test_close_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    made = [centres[i % 60] + 0.05 * rng.normal(size=16) for i in range(400)] + [centres[0]] * 30
    rows = [(i, [float(x) for x in np.float32(v)], 1) for i, v in enumerate(made)] + [(900, None, None), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:430]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    wanted = plain.components(range(430), lambda a, b: close[a, b])
    assert sum(found[i].n_links for i in range(430)) >= 0.99 * (close.sum() - 430)
    assert all(found[i].n_links <= close[i].sum() - 1 and found[i].component_id == wanted[i] for i in range(430))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in (900, 901, 902, 903))


def test_copies_do_not_hide_missed_links(spark, monkeypatch):
    def narrow(graph, exact, queries, least, beam):
        """A search that finds only the vector itself unless the beam is wide."""
        return np.nonzero(queries @ exact.T >= (least if beam >= 64 else 1 - 1e-9))

    monkeypatch.setattr(vector_duplicates, "close_vectors", narrow)
    rng = np.random.default_rng(6)
    pairs = [v + 0.01 * rng.normal(size=v.size) for size in (16, 24) for v in rng.normal(size=(40, size)) for _ in range(2)]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(pairs)] + [(900, [1.0] * 16, 1_000_000), (901, [1.0] * 24, 1_000_000)]
    links = vector_duplicates.link_vectors(spark.createDataFrame(rows, "id long, vector array<double>, copies long"), 0.95, 32, 0.99)
    found = {r.id: r.n for r in links.groupBy("id").agg(F.sum("n").alias("n")).collect()}
    assert all(found[i] >= 2 for i in range(160))


def test_pieces_match_the_library_and_decode(docs, texts, empty):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library, encoded = sentencepiece.SentencePieceProcessor(model_file=path), encode_pieces(docs, path)
    assert {r.doc_id: r.pieces for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(empty, path).count() == 0


def test_page_text_layout(spark):
    html = """<html><head><title>T</title><body><h1>Head</h1><p>One <b>two</b><p>Next<br>line<ul><li>a<li>b<ol><li>x<li>y</ol></ul>
    <table><tr><th>Name<th>N<tr><td>Long name<td>1<tr><td>B<td>22</table><div hidden>no</div><p style="display: none">no</p><script>no</script>end &amp; all"""
    wanted = "Head\n\nOne two\n\nNext\nline\n\n- a\n- b\n  1. x\n  2. y\n\nName       N\nLong name  1\nB          22\n\nend & all"
    assert visible_text(html) == wanted
    assert visible_text("<div>" * 20000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "", "<td>x</tr></p>")], "page_id long, url string, html string")
    assert [r.text for r in extract_page_text(pages).orderBy("page_id").collect()] == [wanted, "", "x"]


def test_checksums_of_packed_ids(spark, docs):
    from promolens.llm.jobs import with_token_crc

    rows = spark.createDataFrame([(1, [1, 2, 70000]), (2, [])], "doc_id long, tokens array<int>")
    assert {r.doc_id: r.ids_crc32 for r in with_token_crc(rows).collect()} == {1: zlib.crc32(np.array([1, 2, 70000], "<u4").tobytes()), 2: 0}
