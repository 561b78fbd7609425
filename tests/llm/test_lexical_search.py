"""Ranked search against scoring every text for every query. All texts here are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from hydrogrid.llm import lexical_search
from hydrogrid.llm.lexical_search import search, signature_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, queries, k=10):
    """(item, rank, doc_id, score), where every text is scored for every query."""
    counted = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    total, some = sum(sum(c.values()) for _, c in counted), sum(bool(c) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    found = []
    for item, text in queries:
        scores = []
        for doc, count in counted:
            m = 10 + 90 * sum(count.values()) * some // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * some + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                                for t in set(TERM.findall((text or "").translate(LOWER)))), doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[1] is not None and s[0] < 0)[:k])]
    return sorted(found)


def _texts(draw, count, longest):
    words = ["The", "the", "of", "a1", "É", "é", "naïve", "中文", "x-y", "don't", *[f"w{k}" for k in range(300)]]
    return [draw.choice([" ", ", ", "\x00"]).join(words[int(len(words) * draw.random() ** 3)] for _ in range(draw.randint(0, draw.choice([5, 60, longest]))))
            for _ in range(count)]


def test_best_documents_equal_those_of_a_full_scan(spark):
    draw = random.Random(5)
    docs, queries = list(enumerate(_texts(draw, 900, 2000))), list(enumerate(_texts(draw, 60, 30)))
    docs += [(5000 + k, docs[k % 7][1]) for k in range(40)] + [(1, "the first id again w299"), (None, "w299 w298"), (6000, None), (6001, "")]
    queries += [(100, None), (101, "nowhere"), (102, "w299 W299 w299"), (102, "w298"), (102, "w298")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    wanted = plain_search(docs, queries[:-1])
    assert sorted(tuple(r) for r in search(table, asked).collect()) == wanted
    assert sorted(tuple(r) for r in search(table, asked, block_queries=9).collect()) == wanted
    index = signature_index(table).checkpoint()
    assert sorted(tuple(r) for r in search(table, asked, k=3, index=index).collect()) == plain_search(docs, queries[:-1], 3)


def test_bounds_are_never_below_scores():
    draw = random.Random(6)
    texts, queries = _texts(draw, 200, 400), lexical_search.Queries(_texts(draw, 30, 40))
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *[len(t.encode()) for t in texts]])
    text, term, often, sizes = queries.occurring(data, offsets)
    queries.set_counts(int((sizes > 0).sum()), int(sizes.sum()), np.bincount(term, minlength=len(queries.terms)))
    scores = queries.sums(text, term, queries.share(often, sizes[text]), len(sizes))
    terms, at = lexical_search.text_terms(data, offsets)
    for row in range(len(texts)):
        found = Counter(terms[at[row]:at[row + 1]].to_pylist())
        hashes = lexical_search._term_hashes(pa.array(list(found), pa.large_binary()))
        entries = [(h, level) for h, n in zip(hashes, found.values()) for level, least in enumerate(lexical_search._LEVELS) if n >= least]
        if entries:
            positions = lexical_search._positions(*(np.array(x) for x in zip(*entries)), 4096)
            block = lexical_search._block(4096, [(row, int(sizes[row]), positions)])
            assert (queries.bounds(4096, sizes[row:row + 1], block[3])[0] >= scores[row]).all()


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "x")], "doc_id int, text string, item_id int, score string")
    asked = spark.createDataFrame([(7, "Two", 1)], "item_id int, text string, doc_id int")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search(docs, asked).collect()] == [(7, 1, 1)]
    assert search(docs.limit(0), asked).count() == 0 and search(docs, asked.limit(0)).count() == 0
