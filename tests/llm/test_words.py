"""Periodic runs and spelling variants against brute force."""

import random

import numpy as np

from marketlens.llm import periodic_runs, spelling


def brute_runs(words, least):
    """Every maximal stretch with its smallest period, period by period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period) and at > start:
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(2)
    for _ in range(1500):
        n, kinds, least = draw.randrange(1, 90), draw.choice([1, 2, 2, 3, 5]), draw.choice([12, 12, 17])
        words = [draw.randrange(kinds) for _ in range(n)]
        if draw.random() < 0.5:  # a periodic end
            start, period = draw.randrange(n), draw.randrange(1, n // 2 + 2)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        assert sorted(map(tuple, periodic_runs.find_runs(np.array(words), least).tolist())) == brute_runs(words, least), words


def test_texts_keep_the_first_period_of_each_run(spark):
    line = "so it goes "
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, line * 5 + "on"), (4, line * 5 + "on"), (5, "a\u00a0b " * 12), (6, "x " * 50_000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, runs string")
    found = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed, r.n_words) for r in periodic_runs.with_periodic_runs(docs).collect()}
    assert found[0] == found[1] == found[2] == ([], "", 0)
    assert found[3] == found[4] == ([(0, 15, 3)], "so it goes on", 16)
    assert found[5] == ([(0, 12, 1)], "a\u00a0b", 12) and found[6] == ([(0, 50_000, 1)], "x", 50_000)
    assert periodic_runs.with_periodic_runs(docs.limit(0)).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_forms_equal_brute_force(spark):
    draw = random.Random(3)
    words = set()
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randrange(7, 11)))
        words.add(word)
        for _ in range(6):
            at = draw.randrange(len(word))
            words.add(word[:at] + draw.choice(["", "a", "b", "é", "aa"]) + word[at + draw.randrange(2) :])
    counts = {w: draw.choice([1, 2, 3, 40, 700]) for w in sorted(words)}
    texts = [" ".join([w.upper() if w.isascii() and i % 2 else w for i in range(n)]) for w, n in counts.items()] + [None, "", "short é123"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")

    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    beside = {w: [v for v in kept if near(v, w)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in beside.items() if vs}
    form = {w: v for w, v in best.items() if kept[v] >= 10 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(beside[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert {tuple(r) for r in spelling.spelling_forms(docs).collect()} == expected
    assert any(v in form for v in form.values())  # chains of several steps occur


def test_no_words_give_no_forms(spark):
    assert spelling.spelling_forms(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
