"""Near-duplicate classes against comparisons of all pairs of made-up texts."""

import random

import numpy as np
import pandas as pd

from marketlens.llm import near_duplicates as N


def brute_force(rows):
    """Smallest id reachable over pairs with a similarity of 0.8 or more."""
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = frozenset(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4)))
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return label


def test_classes_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(0, None), (1, ""), (2, "a b"), (3, "A  b")]
    for base in range(8):
        words = [f"w{draw.randrange(5000)}" for _ in range(150)]
        for copy in range(12):
            edited = list(words)
            for _ in range(copy // 2):
                edited[draw.randrange(150)] = "other"
            rows.append((10 + base * 20 + copy, " ".join(edited)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string")
    found = {r.doc_id: r.class_id for r in N.near_duplicate_classes(docs).collect()}
    assert found == brute_force(rows)
    assert {r.doc_id for r in N.without_near_duplicates(docs).collect()} == set(found.values())


def test_empty_table(spark):
    assert N.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_probability_jaccard():
    draw = np.random.default_rng(0)
    items = draw.integers(0, 2**63, 300).astype(np.uint64)
    a, b = items[:250], items[50:]
    wa, wb = draw.uniform(1, 3, 250), draw.uniform(1, 3, 250)
    x, y = dict(zip(a, wa)), dict(zip(b, wb))
    true = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in items) for d in x.keys() & y.keys())
    agree = np.mean(N.signature(a, wa, 4096) == N.signature(b, wb, 4096))
    assert abs(agree - true) < 0.04


def test_repeated_lines_lose_no_similar_pair(spark):
    draw, missed = np.random.default_rng(1), 0
    keys = N._signed(width=1, bands=24, rows=5).func
    for _ in range(300):
        words = draw.integers(0, 2**62, 100)
        one, other = words[:90], words[10:]  # similarity 0.8
        a, b = keys(pd.Series([np.concatenate([one, np.repeat(one[:30], 49)]), other]))
        missed += not set(a) & set(b)
    assert missed <= 1, missed


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    rows = [(None, "only here"), (None, "twice"), (5, "twice"), (7, "same id"), (7, "same id"), (7, "other text"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.text, r.doc_id) for r in N.without_near_duplicates(docs).collect()), key=str)
    assert found == [("no id", None), ("only here", None), ("other text", 7), ("same id", 7), ("twice", 5)]
