"""Quality rules: an isolation forest over the rule statistics of each document.

Every document is reduced to counts that quality rules look at (words, symbols,
repeated lines and phrases, capitals, marks). Trees split small random samples of the
corpus at random values; a document that few splits isolate is an anomaly. Labelled
rows calibrate the forest twice: statistics that tell good from bad rows are split more
often, though none is left out, and the score above which a document is dropped is the one that separates the
labelled rows best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.store import stored

SPACES = list(b" \t\n\v\f\r")
SYMBOLS = list(b"#*$%&|<>")
MARKS = list(b"!?;:~^=+_{}[]()/\\")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("word_length", "symbol_rate", "mark_rate", "capital_rate", "digit_rate", "dup_line_rate", "repeat_rate")
SCORE_STEPS = 1000
LEAST_WEIGHT = 0.25


def rule_statistics(text: str | None) -> tuple:
    """COUNTS and RATES of one text; null counts as empty, and an empty text has only zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS) + (0.0,) * len(RATES)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = int(seen.sum() - seen[128:192].sum() - seen[SPACES].sum())
    lines = Counter(line for line in raw.split(b"\n") if line.strip())
    repeated_lines = lines.total() - len(lines)
    phrases = list(zip(words, words[1:], words[2:]))
    repeated = {p for p, n in Counter(phrases).items() if n > 1}
    repeated_words, covered = 0, 0
    if repeated:
        for i, phrase in enumerate(phrases):
            if phrase in repeated:
                repeated_words += i + 3 - max(i, covered)
                covered = i + 3
    symbols = int(seen[SYMBOLS].sum())
    return (
        len(words), chars, symbols, repeated_lines, repeated_words,
        chars / len(words), symbols / chars, seen[MARKS].sum() / chars, seen[65:91].sum() / chars, seen[48:58].sum() / chars,
        repeated_lines / lines.total(), repeated_words / len(words),
    )


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with the rule statistics of its text."""
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", " + ", ".join(f"{c} double" for c in RATES)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([rule_statistics(t) for t in batch["text"]], columns=[*COUNTS, *RATES])
            rows.insert(0, "doc_id", batch["doc_id"].array)
            yield rows

    return docs.select("doc_id", "text").mapInPandas(measure, schema)


@dataclass
class IsolationForest:
    """Trees in heap layout: node i has the children 2i+1 and 2i+2; `cut` is NaN at a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    usual_path: float

    @classmethod
    def grow(cls, rows: np.ndarray, weights: np.ndarray, n_trees: int, sample_size: int, seed: int) -> IsolationForest:
        """`weights`: how often each column is split, relative to the others."""
        rng = np.random.default_rng(seed)
        size = min(sample_size, len(rows))
        depth = int(np.ceil(np.log2(max(size, 2))))
        nodes = 2 ** (depth + 1) - 1
        feature, cut, path = np.zeros((n_trees, nodes), np.int32), np.full((n_trees, nodes), np.nan), np.zeros((n_trees, nodes))

        def split(tree: int, node: int, part: np.ndarray, level: int) -> None:
            low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if level == depth or len(part) < 2 or not len(varied):
                path[tree, node] = level + unsuccessful_search(len(part))
                return
            f = rng.choice(varied, p=weights[varied] / weights[varied].sum())
            feature[tree, node], cut[tree, node] = f, rng.uniform(low[f], high[f])
            left = part[:, f] <= cut[tree, node]
            split(tree, 2 * node + 1, part[left], level + 1)
            split(tree, 2 * node + 2, part[~left], level + 1)

        for tree in range(n_trees):
            split(tree, 0, rows[rng.choice(len(rows), size, replace=False)], 0)
        return cls(feature, cut, path, unsuccessful_search(size) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; short average paths score high."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.zeros(len(rows), np.int64)
            while True:
                at = cut[node]
                inner = ~np.isnan(at)
                if not inner.any():
                    break
                node = np.where(inner, 2 * node + 1 + (rows[every, feature[node]] > at), node)
            total += path[node]
        return 2.0 ** (-total / len(self.cut) / self.usual_path)


def unsuccessful_search(n: int) -> float:
    """Mean depth at which a search in a random binary tree of n keys fails."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def separation(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Per column, how well it orders good against bad rows: 1 fully, and LEAST_WEIGHT at least.

    The minimum keeps every column in use, for junk of kinds that no label shows.
    Without rows of both kinds all columns count alike.
    """
    if good.all() or not good.any():
        return np.ones(rows.shape[1])
    ranks = pd.DataFrame(rows).rank().to_numpy()
    n = good.sum()
    area = (ranks[good].sum(0) - n * (n + 1) / 2) / (n * (len(good) - n))
    return np.maximum(np.abs(2 * area - 1), LEAST_WEIGHT)


def best_threshold(tally: list[tuple[int, int, int]]) -> float:
    """The score step above which dropping rows gives the best balanced accuracy.

    `tally` holds (step, good rows, bad rows). Between equally good steps the middle one
    is taken. Without rows of both kinds nothing is dropped.
    """
    good, bad = np.zeros(SCORE_STEPS + 1), np.zeros(SCORE_STEPS + 1)
    for step, g, b in tally:
        good[step] += g
        bad[step] += b
    if not good.sum() or not bad.sum():
        return 1.0
    value = np.cumsum(good) / good.sum() + 1 - np.cumsum(bad) / bad.sum()
    best = np.flatnonzero(value >= value.max() - 1e-12)
    return (best[len(best) // 2] + 1) / SCORE_STEPS


@dataclass
class QualityJudge:
    """A calibrated forest; a document is fit if it passes the base rules and scores below `threshold`."""

    forest: IsolationForest | None
    threshold: float

    def anomaly(self, rates: np.ndarray) -> np.ndarray:
        return self.forest.score(rates) if self.forest else np.zeros(len(rates))


def base_failed(n_words, n_repeat_words):
    """Under 50 words, or over half of the words in repeated phrases; for columns and series alike."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def with_anomaly(measured: DataFrame, judge: QualityJudge) -> DataFrame:
    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        return pd.Series(judge.anomaly(np.column_stack(columns)))

    return measured.withColumn("anomaly", anomaly(*RATES))


def calibrate(measured: DataFrame, labels: DataFrame, n_trees: int = 100, sample_size: int = 256, seed: int = 7) -> QualityJudge:
    """Grow the forest and set its threshold; `measured` has the rule statistics and base_failed.

    The forest is grown on at most n_trees * sample_size documents that pass the base rules,
    those with the lowest hashed ids, whose labels also weigh the statistics. The threshold
    comes from all labelled documents. A null label counts as none; without usable labels
    the forest drops nothing.
    """
    passed = measured.where("not base_failed")
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    lowest = passed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_trees * sample_size)
    pool = lowest.join(quality, "doc_id", "left").orderBy(F.xxhash64("doc_id"), "doc_id").select(F.col("quality").cast("double"), *RATES).toPandas().to_numpy(float)
    if not len(pool):
        return QualityJudge(None, 1.0)
    known = pool[~np.isnan(pool[:, 0])]
    forest = IsolationForest.grow(pool[:, 1:], separation(known[:, 1:], known[:, 0] > 0), n_trees, sample_size, seed)
    step = F.floor(F.col("anomaly") * SCORE_STEPS).cast("int").alias("step")
    scored = with_anomaly(passed.join(quality, "doc_id"), QualityJudge(forest, 1.0))
    tally = scored.groupBy(step).agg(F.count_if(F.col("quality") > 0), F.count_if(F.col("quality") <= 0)).collect()
    return QualityJudge(forest, best_threshold(tally))


def measured_documents(docs: DataFrame) -> DataFrame:
    return stored(with_rule_statistics(docs).withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: rule statistics, base_failed, anomaly (0 to 1), threshold and kept.

    Documents that fail the base rules are never kept; the forest judges the others. A
    null text counts as empty; an empty table gives no rows.
    """
    measured = measured_documents(docs)
    judge = calibrate(measured, labels)
    kept = ~F.col("base_failed") & (F.col("anomaly") < judge.threshold)
    return with_anomaly(measured, judge).withColumns({"threshold": F.lit(judge.threshold), "kept": kept})


def keep_fit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that judge_documents would keep; each text is judged where it is."""
    judge = calibrate(measured_documents(docs), labels)

    @F.pandas_udf("boolean")
    def fit(texts: pd.Series) -> pd.Series:
        rows = pd.DataFrame([rule_statistics(t) for t in texts], columns=[*COUNTS, *RATES])
        return ~base_failed(rows["n_words"], rows["n_repeat_words"]) & (judge.anomaly(rows[list(RATES)].to_numpy(float)) < judge.threshold)

    return docs.where(fit("text"))
