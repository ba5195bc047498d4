"""Text counts, the line model and its verdicts."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from kestrel.llm.line_labelling import (LINE_FEATURES, LineModel, drop_boilerplate_documents, fit_lines, learn_lines, repeated_window_words,
                                        with_line_quality)

SCHEMA = "doc_id long, text string, quality string"


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a", "b", "Ü", " ", " ", "\n", "\t", "#", "$", "　", "日"]) for _ in range(rng.randint(0, 120))) for _ in range(80)]
    got = with_line_quality(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA), None).collect()
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])) and q.content_words == len(words)


def test_damaged_text_is_counted(spark):
    # deliberately damaged UTF-8: a lone first byte and an impossible byte
    docs = spark.sql("select 1L as doc_id, cast(X'61C3A920C362FF0A23' as string) as text")
    q = with_line_quality(docs, None).first().quality
    assert (q.n_words, q.word_chars, q.n_symbols) == (3, 6, 1)


def test_repeated_windows():
    assert repeated_window_words(b"a b c d e f a b c d e".split()) == 10
    assert repeated_window_words([b"a"] * 6) == 6 and repeated_window_words([b"a"] * 5) == 0


def test_viterbi_equals_all_labellings():
    rng = np.random.default_rng(1)
    for n in range(1, 8):
        model = LineModel(rng.normal(size=LINE_FEATURES), rng.normal(size=(2, 2)))
        features = rng.normal(size=(n, LINE_FEATURES))
        gain = features @ model.weights
        score = lambda y: sum(g for g, v in zip(gain, y) if v) + sum(model.moves[a, b] for a, b in zip(y, y[1:]))
        assert tuple(model.content(features).astype(int)) == max(itertools.product((0, 1), repeat=n), key=score)
    assert len(model.content(np.zeros((0, LINE_FEATURES)))) == 0


def test_model_tells_content_from_boilerplate(spark):
    rng = random.Random(8)
    good = lambda: " ".join(rng.choice(["some", "plain", "prose", "words"]) for _ in range(20)) + "."
    bad = lambda: " | ".join(rng.choice(["MENU", "HOME", "$$$"]) for _ in range(8))
    rows = [(i, "\n".join((good if i % 2 else bad)() for _ in range(rng.randint(1, 9))), "clash") for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = learn_lines(docs, labels)
    assert {r.doc_id for r in drop_boilerplate_documents(docs, model).collect()} == {i for i in range(120) if i % 2}
    mixed = spark.createDataFrame([(1, "\n".join([good(), good(), good(), bad(), bad(), bad()]), "x"), (2, None, "x"), (3, "", "x"), (None, "a\n" * 30000, "x")], SCHEMA)
    found = {r.doc_id: r.quality.content_words for r in with_line_quality(mixed, model).collect()}
    assert found[1] == 60 and found[2] == found[3] == 0
    assert learn_lines(docs, labels.where("quality = 1")) is None and drop_boilerplate_documents(docs.limit(0), None).count() == 0


def test_fit_follows_labels():
    rows = np.zeros((5, LINE_FEATURES))
    rows[:, 0] = 1
    other = rows.copy()
    other[:, 2] = 1
    model = fit_lines([rows, other] * 10, [1, 0] * 10)
    assert model.content(rows).all() and not model.content(other).any()
