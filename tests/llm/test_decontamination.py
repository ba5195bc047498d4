"""Benchmark items hidden in documents are found; clean documents are left alone."""

from __future__ import annotations

import math
import random
from collections import Counter

from kestrel.llm import decontamination
from kestrel.llm.decontamination import drop_leaking, with_leaks

SCHEMA = "doc_id long, text string, leaks string"


def test_planted_items_are_found(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(say(rng.randint(15, 60)))) for i in range(40)]
    docs, want = [], set()
    for i in range(200):
        body = say(rng.randint(5, 300))
        if i % 4 == 0:
            item, text = rng.choice(items)
            planted = text.split()
            if i % 8 == 0:  # a light change keeps the similarity above the limit
                planted = planted[1:] if len(planted) > 30 else planted
                planted = [planted[0].upper() + ",", *planted[1:]]
            at = rng.randrange(len(body))
            body[at:at] = planted
            want.add((i, item))
        docs.append((i, " ".join(body), "clash"))
    docs, bench = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = lambda: {(r.doc_id, x.item_id) for r in with_leaks(docs, bench).collect() for x in r.leaks}
    assert found() == want
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 2000)  # several blocks of items
    assert found() == want
    assert {r.doc_id for r in drop_leaking(docs, bench).collect()} == set(range(200)) - {d for d, _ in want}


def test_odd_rows(spark):
    item = "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (None, f"x {item} y", "x"), (3, "two words", "x"), (3, item * 20000, "x")], SCHEMA)
    bench = spark.createDataFrame([(1, item), (1, item), (None, None), (2, ""), (3, "Two words!")], "item_id long, text string")
    kept = drop_leaking(docs, bench)
    assert kept.columns == ["doc_id", "text", "leaks"] and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_leaking(docs, none).count() == 5 and drop_leaking(docs.limit(0), bench).count() == 0


def test_short_items_are_found_inside_texts(spark):
    docs = spark.createDataFrame([(1, "They saw seven green geese, again"), (2, "green seven geese"), (3, "geese"), (4, "Seven, green geese")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "seven green geese"), (2, "they saw"), (3, "seven green ducks")], "item_id long, text string")
    found = {(r.doc_id, x.item_id, x.first_word, x.words) for r in with_leaks(docs, bench).collect() for x in r.leaks}
    assert found == {(1, 1, 2, 3), (1, 2, 0, 2), (4, 1, 0, 3)}


def test_equals_a_comparison_with_every_window(spark):
    rng = random.Random(8)
    say = lambda n: [f"w{rng.randint(0, 400)}" for _ in range(n)]
    items = {i: say(rng.choice([2, 7, 20, 40, 60])) for i in range(25)}
    texts = {}
    for d in range(120):
        planted = list(rng.choice(list(items.values())))
        for _ in range(rng.randint(0, 3)):
            planted[rng.randrange(len(planted))] = "changed"
        texts[d] = say(rng.randint(0, 60)) + planted + say(rng.randint(0, 60))
    grams = lambda words: Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    having = Counter(g for words in items.values() for g in grams(words))
    weight = lambda bag: sum(n * math.log(1 + len(items) / having[g] if having[g] else 1 + len(items)) for g, n in bag.items())
    alike = lambda a, b: weight(a & b) / weight(a | b)
    want = {(d, i) for d, words in texts.items() for i, item in items.items()
            if any(alike(grams(words[at:at + len(item)]), grams(item)) >= 0.8 for at in range(len(words)))}
    docs = spark.createDataFrame([(d, " ".join(words)) for d, words in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    assert {(r.doc_id, x.item_id) for r in with_leaks(docs, bench).collect() for x in r.leaks} == want and len(want) > 30
