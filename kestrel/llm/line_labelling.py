"""Quality rules: counts over a text's words and lines, and a sequence model that marks boilerplate lines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, free_name, text_udf
from kestrel.llm.quality_classifier import training_fold

# The model learns from at most this many labelled documents of at most this many lines.
SAMPLE_DOCUMENTS = 2000
SAMPLE_LINES = 300
# Part of a document's words that must stand in content lines.
MIN_CONTENT_SHARE = 0.5

WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_CONTINUATIONS = bytes(range(0x80, 0xC0))  # the bytes of a UTF-8 character behind its first one
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
LINE_FEATURES = 7


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that lie in a run of ``window`` words found at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter(map(seen.setdefault, words, count(1)), np.uint64, len(words))
    keys = sum(ids[i:i + n] * _MULTIPLIERS[i] for i in range(window))
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    starts = size[group] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:i + n] |= starts
    return int(covered.sum())


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of ``LINE_FEATURES`` numbers for each line, each between 0 and about 1."""
    rows, seen = [], set()
    for line in lines:
        size = len(line)
        rows.append((1.0, len(line.split()), (size - len(line.translate(None, _SYMBOLS))) / size,
                     (size - len(line.translate(None, _CAPITALS))) / size, line.rstrip()[-1:] in (b".", b"!", b"?"),
                     line in seen, line.count(b"|") > 1))
        seen.add(line)
    features = np.array(rows, float).reshape(-1, LINE_FEATURES)
    features[:, 1] = np.log1p(features[:, 1]) / 5
    return features


@dataclass
class LineModel:
    """Linear-chain conditional random field with the labels boilerplate (0) and content (1).

    A labelling's score sums ``weights @ features`` over the content lines and
    ``moves[a, b]`` over neighbouring lines labelled a and b.
    """

    weights: np.ndarray
    moves: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """The best labelling (Viterbi): True for each content line."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        boilerplate, content, came = 0.0, 0.0, []
        for i, gain in enumerate((features @ self.weights).tolist()):
            if i:
                to0, to1 = boilerplate + m00 < content + m10, boilerplate + m01 <= content + m11
                came.append((to0, to1))
                boilerplate, content = (max(boilerplate + m00, content + m10), max(boilerplate + m01, content + m11))
            content += gain
        label = content >= boilerplate
        labels = [label]
        for step in reversed(came):
            label = step[label]
            labels.append(label)
        return np.array(labels[::-1][:len(features)], bool)


def fit_lines(documents_: list[np.ndarray], labels: list[int], steps: int = 150, penalty: float = 1.0) -> LineModel:
    """Fit by gradient ascent on the likelihood, every line carrying its document's label.

    All documents advance together, one line at a time, through the forward and backward
    sums. The weights move by the signs of the gradient with adapted steps.
    """
    d, t = len(documents_), max(map(len, documents_))
    x, real = np.zeros((d, t, LINE_FEATURES)), np.zeros((d, t), bool)
    for i, rows in enumerate(documents_):
        x[i, :len(rows)], real[i, :len(rows)] = rows, True
    y = np.array(labels, float)[:, None] * real
    both = real[:, 1:]
    kept_moves = np.array([[((1 - y[:, 1:]) * both).sum(), 0.0], [0.0, (y[:, 1:] * both).sum()]])
    theta, step, last = np.zeros(LINE_FEATURES + 4), np.full(LINE_FEATURES + 4, 0.1), np.zeros(LINE_FEATURES + 4)
    for _ in range(steps):
        moves = theta[LINE_FEATURES:].reshape(2, 2)
        gain = np.stack([np.zeros((d, t)), x @ theta[:LINE_FEATURES]], axis=2)
        forward, backward = np.zeros((d, t, 2)), np.zeros((d, t, 2))
        forward[:, 0] = gain[:, 0]
        for i in range(1, t):
            reached = np.logaddexp(forward[:, i - 1, :1] + moves[0], forward[:, i - 1, 1:] + moves[1]) + gain[:, i]
            forward[:, i] = np.where(real[:, i, None], reached, forward[:, i - 1])
        for i in range(t - 2, -1, -1):
            ahead = backward[:, i + 1] + gain[:, i + 1]
            reached = np.logaddexp(moves[:, 0] + ahead[:, :1], moves[:, 1] + ahead[:, 1:])
            backward[:, i] = np.where(real[:, i + 1, None], reached, 0.0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * real
        pairs = np.exp(forward[:, :-1, :, None] + moves + (backward + gain)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate([np.einsum("dt,dtk->k", y - chance, x),
                                (kept_moves - (pairs * both[:, :, None, None]).sum(axis=(0, 1))).ravel()]) - penalty * theta
        step = np.clip(np.where(slope * last > 0, step * 1.2, np.where(slope * last < 0, step * 0.5, step)), 1e-6, 1.0)
        theta, last = theta + np.sign(slope) * step, slope
    return LineModel(theta[:LINE_FEATURES], theta[LINE_FEATURES:].reshape(2, 2))


def learn_lines(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LineModel | None:
    """The line model from a fixed sample of documents labelled good (1) or bad (0) in ``labels.quality``.

    Half of the sample is taken from each label; of rows that repeat a ``doc_id`` one counts.
    None if a label is missing.
    """
    def measure(text: bytes) -> list[float]:
        return line_features([line for line in text.split(b"\n") if line.strip()]).ravel().tolist()

    ids = [labels.where(F.col("quality") == label).select("doc_id", F.lit(label).alias("label")).distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents // 2) for label in (0, 1)]
    # The features are taken where the texts are, so the driver holds a few numbers a line and no text.
    rows = (
        docs.select("doc_id", "text").where(F.size(F.split("text", "\n", -1)) <= SAMPLE_LINES)
        .join(F.broadcast(ids[0].union(ids[1])), "doc_id")
        .select("doc_id", "label", text_udf(measure, pa.list_(pa.float64()), "array<double>")("text").alias("features"))
        .where(F.size("features") > 0).groupBy("doc_id", "label").agg(F.min("features").alias("features")).collect()
    )
    sample = [(np.array(r.features).reshape(-1, LINE_FEATURES), r.label) for r in sorted(rows)]
    if len({label for _, label in sample}) < 2:
        return None
    return fit_lines([features for features, _ in sample], [label for _, label in sample])


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]


def with_line_quality(docs: DataFrame, model: LineModel | None, column: str = "quality") -> DataFrame:
    """``docs`` with counts over the words and lines of each text, in a struct column.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in runs of five that occur twice or
    more) and ``content_words`` (words in lines that ``model`` marks as content; all words
    without a model). Words are separated by ASCII white space, lines without a word do not
    count, and a null text has no words. Damaged UTF-8 is counted as it stands: every byte that
    can begin a character is one.
    """

    def measure(text: bytes) -> dict[str, int]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        good = len(words)
        if model is not None and lines:
            marks = model.content(line_features(lines))
            good = sum(len(line.split()) for line, mark in zip(lines, marks) if mark)
        values = (len(words), len(b"".join(words).translate(None, _CONTINUATIONS)), len(text) - len(text.translate(None, _SYMBOLS)),
                  len(lines) - len(set(lines)), repeated_window_words(words), good)
        return dict(zip(_COUNTS, values))

    measured = text_udf(measure, pa.struct([(c, pa.int64()) for c in _COUNTS]), f"struct<{','.join(f'{c}:long' for c in _COUNTS)}>")
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != column.lower()]
    return docs.select(*rest, measured("text").alias(column))


def drop_boilerplate_documents(docs: DataFrame, model: LineModel | None, min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """``docs`` of whose words at least ``min_share`` stand in content lines; texts without words go."""
    name = free_name(docs, "quality")
    enough = (F.col(f"{name}.n_words") > 0) & (F.col(f"{name}.content_words") >= min_share * F.col(f"{name}.n_words"))
    return with_line_quality(docs, model, name).where(enough).select(docs.columns)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and verdict of the line model for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = documents(spark, tables_dir, "labels").where(training_fold(F.col("doc_id")))
    found = with_line_quality(docs, learn_lines(docs, labels)).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(
        "doc_id", *_COUNTS[:5], failed.alias("base_failed"),
        (~failed & (F.col("content_words") >= MIN_CONTENT_SHARE * F.col("n_words"))).alias("kept"), "content_words")
