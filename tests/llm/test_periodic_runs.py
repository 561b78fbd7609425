"""Periodic runs against a search that tries every period at every word. All texts here are made up."""

import random

from hydrogrid.llm.periodic_runs import find_runs


def plain_runs(words, repeats=4, least=6):
    """(start, length, period) of all runs, by start, then period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    return " ".join(w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs))


def _repetitive(draw):
    words, size, signs = [], draw.choice([0, 1, 5, 6, 7, 20, 60, 200]), draw.choice([1, 2, 3, 50])
    while len(words) < size:
        unit = [f"w{draw.randrange(signs)}" for _ in range(draw.randint(1, 9))]
        words += (unit * draw.randint(1, 9))[:draw.randint(1, 60)]
    return words[:size]


def test_runs_equal_those_of_a_plain_search(spark):
    draw = random.Random(4)
    texts = [_repetitive(draw) for _ in range(1500)]
    spaces = [" ", "\n", " \t", "\r\n\x0b\x0c"]
    docs = spark.createDataFrame([(k, draw.choice(["", " "]) + draw.choice(spaces).join(t)) for k, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    for k, words in enumerate(texts):
        wanted = plain_runs(words)
        assert [tuple(r) for r in found[k].runs] == wanted, words
        assert found[k].collapsed == collapsed(words, wanted)
    twice = {r.doc_id: r for r in find_runs(docs.where("doc_id < 300"), repeats=2, least_words=2).collect()}
    assert all([tuple(r) for r in twice[k].runs] == plain_runs(texts[k], 2, 2) for k in twice)


def test_odd_rows(spark):
    long = "no-break\u00a0space " * 100_000
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, " \n", None), (3, long, "x"), (4, "a a a a a", "x"), (5, "a a a a a a", "x"),
            (6, "word " * 7 + "end", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Runs string")
    found = find_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"] and found.count() == len(rows)
    assert {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.where("doc_id > 1").collect()} == {
        2: ([], ""), 3: ([(0, 100_000, 1)], "no-break\u00a0space"), 4: ([], "a a a a a"), 5: ([(0, 6, 1)], "a"), 6: ([(0, 7, 1)], "word end")}
    assert find_runs(docs.limit(0)).count() == 0
