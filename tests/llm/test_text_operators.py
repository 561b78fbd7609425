"""Small cases of the text operators, checked by hand or by brute force. All texts here are made up."""

import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hydrogrid.llm import (byte_bpe, fingerprints, main_text, mixing, near_duplicates, neighbours, repeated_lines, secrets,
                           toxicity, url_filters)

LONG = " ".join(f"w{k}" for k in range(100))
DOCS = "doc_id bigint, text string, source string, lines string, key string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows, a very long text, and columns named like the operators' own."""
    rows = [(1, LONG, "a"), (1, LONG, "a"), (2, LONG + " end", "a"), (None, LONG, None), (3, None, "b"), (4, "", "b"),
            (5, " \n\t", "b"), (6, "one", "a"), (7, "long " * 30_000, "b"), (8, "other words stand here now", None)]
    return spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_of_odd_rows(odd, empty):
    found = near_duplicates.near_duplicates(odd).collect()
    assert len(found) == 10
    classes = {(row.doc_id, row.text_key): (row.class_id, row.links, row.copies) for row in found}
    key = hashlib.md5(LONG.encode()).hexdigest()
    assert classes[1, key] == (1, 1, 3) and classes[None, key] == (1, 1, 3)
    assert [(r.class_id, r.links) for r in found if r.doc_id == 2] == [(1, 1)]
    assert {r.doc_id: r.class_id for r in found if r.doc_id in (3, 4, 5, 6, 7, 8)} == {3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8}
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6, 7, 8]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_match_all_pairs_also_in_blocks(spark):
    base = [f"t{k}" for k in range(60)]
    texts = [" ".join([*base[:k], "new", *base[k + 1:]]) for k in range(0, 60, 4)] + ["quite another text of some words"]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    links = [sum(a is not b and len(a & b) / len(a | b) >= 0.8 for b in sets) for a in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for limits in ({}, {"block_grams": 200}, {"block_texts": 4}):
        found = near_duplicates.near_duplicates(docs, **limits).orderBy("doc_id").collect()
        assert [r.links for r in found] == links
        assert [r.class_id for r in found] == [0] * 15 + [15]


def test_blocks_of_short_texts_are_bounded_by_their_number(spark):
    texts = spark.range(26_000).select(F.when(F.col("id") < 2, "few").otherwise("many").alias("group"), F.lit(76).alias("grams"))
    assert {r.group: r.blocks for r in near_duplicates.block_counts(texts).collect()} == {"few": 1, "many": 9}


def _most_memory(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_comparing_a_full_block_takes_little_memory():
    random = np.random.default_rng(1)
    alike = random.integers(0, 1 << 60, 40, dtype=np.uint64)
    sets = [np.unique(np.append(alike[random.random(40) < 0.95], np.uint64(k % 7))) for k in range(near_duplicates.BLOCK_TEXTS)]
    assert _most_memory(lambda: near_duplicates._links(sets, 0.8)) < 100e6
    some = [set(x.tolist()) for x in sets[::3]]
    linked = near_duplicates._links(sets[::3], 0.8)
    assert linked.tolist() == [[len(a & b) >= 0.8 * len(a | b) for b in some] for a in some]


def test_hashing_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"id": range(4000), "key": ["k"] * 4000, "text": ["some words of a text " * 100] * 4000})
    hashing = near_duplicates._band_hashes(5, 2, 2, 1)
    assert _most_memory(lambda: [None for _ in hashing(iter([batch]))]) < 60e6


def test_repeated_lines_keep_the_first_copy(spark, odd, empty):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    texts = [f"{a}\n{b}\nshort", f"start\n{a}\n\n{b}\nshort\nend", f"{a}\n{c}", f"{c}\nshort", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert found == {0: (texts[0], []), 1: ("start\n\nend", [1, 3, 4]), 2: (texts[2], []), 3: (texts[3], []), 4: (None, [])}
    same = repeated_lines.without_repeated_lines(odd)
    assert same.count() == 10 and same.columns == [*odd.columns, "removed_lines"]
    assert repeated_lines.without_repeated_lines(empty).count() == 0


def test_mix_comes_near_its_targets(spark):
    rows = [(k, " ".join(["word"] * (50 + k % 7 * 40)), f"s{k % 4}") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.mix_plan(docs, block_words=16, shard_words=4000)
    first = plan.orderBy("doc_id").collect()
    assert first == mixing.mix_plan(docs.repartition(5), block_words=16, shard_words=4000).orderBy("doc_id").collect()
    total = sum(r.size for r in first)
    for number, weight in enumerate((5, 2, 1, 5)):
        mine = [r for r in first if r.source == f"s{number}"]
        assert mine[0].target == pytest.approx(total * weight / 13)
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, rel=0.02)
    assert all(r.taken <= 3 * r.size for r in first)
    words = mixing.mixed_documents(docs, block_words=16, shard_words=4000).agg(F.sum(F.size(F.split("text", "word")) - 1)).first()[0]
    assert words == sum(r.taken for r in first)


def test_mix_limits_small_sources_and_takes_odd_rows(spark, odd, empty):
    docs = spark.createDataFrame([(1, "a " * 10, "a"), (2, "b " * 990, "b")], "doc_id bigint, text string, source string")
    target = {r.source: (r.target, r.taken) for r in mixing.mix_plan(docs, block_words=5).collect()}
    assert target == {"a": (30.0, 30), "b": (970.0, 970)}
    plan = mixing.mix_plan(odd).collect()
    assert len(plan) == 10 and {r.size for r in plan if r.doc_id in (3, 4, 5)} == {0}
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix_plan(empty).count() == 0


def test_small_sources_give_their_share_to_the_word(spark):
    rows = [(1, "t " * 20, "a"), (2, "s " * 60, "b"), (3, "s " * 40, "b"), (4, "m " * 3000, "c"), *[(k, "b " * 900, "d") for k in range(5, 400)]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.mix_plan(docs).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    found = {r.source: (r.target, r.taken) for r in plan}
    assert found["a"] == (60.0, 60) and found["b"] == (300.0, 300) and abs(found["c"][1] - 9000) <= 128
    docs = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(100)), "a"), (2, "b " * 100, "b")], "doc_id bigint, text string, source string")
    taken = {r.source: r.taken for r in mixing.mix_plan(docs).collect()}
    assert taken == {"a": 143, "b": 57}


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "some text", 5, 6, 7, "<p>x")], "doc_id bigint, text string, tokens int, ends int, removed_lines int, html string")
    assert byte_bpe.encode(docs, byte_bpe.Vocabulary.load()).columns == ["doc_id", "removed_lines", "html", "tokens", "ends"]
    assert repeated_lines.without_repeated_lines(docs).columns == ["doc_id", "text", "tokens", "ends", "html", "removed_lines"]
    assert main_text.main_texts(docs).columns == ["doc_id", "tokens", "ends", "removed_lines", "text"]


def test_pieces_with_equal_hashes_keep_their_own_tokens():
    # The two words of the Thue-Morse sequence have equal polynomial hashes modulo 2**64, whatever the base.
    import numpy as np
    signs = ["".join("ab"[(bin(k).count("1") + flip) % 2] for k in range(2048)) for flip in (0, 1)]
    vocabulary = byte_bpe.Vocabulary.load()
    tokens, at = byte_bpe.Encoder(vocabulary).encode(np.frombuffer("".join(signs).encode(), np.uint8), np.array([0, 2048, 4096]))
    assert [vocabulary.decode(tokens[a:b]).tobytes().decode() for a, b in zip(at, at[1:])] == signs


def test_apportionment_deals_seats_by_highest_quotients(spark):
    votes = [53, 24, 23, 7, 0, 53, 1]
    for seats in (0, 1, 3, 7, 40, 1000):
        quotients = sorted(((-v / (2 * k + 1), n) for n, v in enumerate(votes) if v for k in range(seats)))[:seats]
        wanted = [sum(n == party for _, n in quotients) for party in range(len(votes))]
        rows = spark.createDataFrame([(0, n, float(v), seats) for n, v in enumerate(votes)], "g int, party int, votes double, seats bigint")
        assert [r.quota for r in mixing.apportion(rows, ["g"], "party", "votes", "seats").orderBy("party").collect()] == wanted


def test_fingerprints(spark, odd, empty):
    found = {(r.doc_id, r.text): r.fingerprint for r in fingerprints.fingerprints(odd, ["doc_id", "text"]).collect()}
    assert len(found) == 9 and found[1, LONG] == found[None, LONG] and found[3, None] == found[5, " \n\t"] == 0
    assert bin((found[1, LONG] ^ found[2, LONG + " end"]) & (1 << 64) - 1).count("1") <= 6
    assert fingerprints.fingerprints(empty, ["doc_id"]).count() == 0


def test_fingerprints_within_a_radius(spark):
    values = [0, 1, 7, 15, -1, -2, 1 << 40, (1 << 40) + 7, (1 << 62) + 1, -(1 << 63), None, 0]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    known = {v for v in values if v is not None}
    apart = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1")
    wanted = {(a, b, apart(a, b)) for a in known for b in known if a != b and apart(a, b) <= 3}
    found = [tuple(r) for r in fingerprints.within_radius(rows, rows).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_secrets_match_a_plain_search(spark, odd, empty):
    # All credentials here are made up for the test.
    text = ("token=abc secret: token: abcdefgh TOKEN = 'x.y-z_12' \U0001F600 password:\"hunter22\" AKIA" + "A1" * 9 + " " + "ab12" * 7)
    docs = spark.createDataFrame([(1, text), (2, "no key here"), (3, None)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [("assign", "TOKEN = 'x.y-z_12"), ("assign", 'password:"hunter22'), ("access", "AKIA" + "A1" * 9),
                         ("hex", "ab12" * 7)], 2: [], 3: []}
    runs = spark.createDataFrame([(1, "f" * 23 + " " + "0" * 24 + "g" + "a1" * 30 + "F" + "b" * 23)], "doc_id bigint, text string")
    assert [(s.start, s.end) for s in secrets.find_secrets(runs).first().secrets] == [(24, 48), (49, 109)]
    assert secrets.find_secrets(odd).count() == 10 and secrets.find_secrets(empty).count() == 0


def test_many_secrets_match_a_plain_search(spark):
    # All credentials here are made up for the test.
    parts = ["token=abcdef%d", "secret: %d", "\U0001F600 AKIA%020d", "%024x", "nothing %d", "api_key='x%d"]
    texts = [" ".join(parts[k * k % 6] % k for k in range(count)) for count in (1, 64, 65, 129, 9000)]
    rules = [rule for rule in secrets.RULES if rule.kind in ("assign", "access", "hex")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in secrets.find_secrets(docs, rules).collect():
        assert [tuple(s) for s in row.secrets] == sorted(
            (m.start(), order, rule.kind, m.end()) for order, rule in enumerate(rules)
            for m in re.finditer(rule.pattern, texts[row.doc_id]) if len(m[rule.group]) >= rule.least)


def test_private_keys_are_found_whole(spark):
    # The keys are made up for the test.
    lines = "\n".join(["MIIEow+/" * 8] * 30 + ["abcdEFG="])
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [f"{first}\n{lines}\n{last}", f"{first}\n{headers}{lines}\n{last}", f"{first}\n{lines}\n{last}".replace("\n", "\\n"),
            f"{first}\n{lines}", f"{first}\n{headers}{lines}", first]
    docs = spark.createDataFrame([(k, f"before {key}\nThanks - and {keys[0]} after") for k, key in enumerate(keys)], "doc_id bigint, text string")
    for row in secrets.find_secrets(docs).join(docs, "doc_id").collect():
        assert [row.text[s.start:s.end] for s in row.secrets if s.kind == "private"] == [keys[row.doc_id], keys[0]]


def test_mandatory_trigrams():
    sets = lambda pattern: [[set(s) for s in clause] for clause in secrets.mandatory_trigrams(pattern)]
    assert sets("abcd[0-9]+xyz") == [[{"abc", "bcd"}], [{"xyz"}]]
    assert sets("(?:abc|xyz)?[0-9]") == [] and sets("[0-9a-f]+") == []
    assert sets("ab?cd") == [[{"abc", "bcd"}, {"acd"}]]


def test_toxicity_chain_learns_words_and_beginnings(spark, odd, empty):
    rows = [(k, f"plain text number {k} with common words {'grumbl' + 'abcdefgh'[k % 8] if k % 3 == 0 else 'fine'}", int(k % 3 == 0), int(k % 2))
            for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")
    chain = toxicity.fit_chain(docs.where("doc_id < 200"), docs)
    scored = toxicity.category_probabilities(docs, chain).join(docs.select("doc_id", F.col("toxic").alias("known")), "doc_id")
    assert scored.where("(toxic >= 0.5) <> (known = 1)").count() == 0
    assert toxicity.without_toxic(docs, chain).count() == 200
    unseen = spark.createDataFrame([(1, "a grumbling zzz"), (2, "a nice zzz"), (3, None)], "doc_id bigint, text string")
    assert [r.doc_id for r in toxicity.without_toxic(unseen, chain).orderBy("doc_id").collect()] == [2, 3]
    assert toxicity.without_toxic(odd, chain).columns == odd.columns
    assert toxicity.without_toxic(odd, toxicity.fit_chain(odd, docs.limit(0))).count() == 10
    assert toxicity.category_probabilities(empty, chain).count() == 0
    repeated = toxicity.fit_chain(docs.where("doc_id < 200").union(docs.where("doc_id < 200")), docs.union(docs))
    assert [x.constant for x in repeated] == pytest.approx([x.constant for x in chain], abs=1e-3)


PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_tokens_equal_those_of_the_public_encoder(spark, odd, empty):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_bpe.Vocabulary.load()
    data = vocabulary.data.tobytes()
    ranks = {data[a:a + n]: k for k, (a, n) in enumerate(zip(vocabulary.starts, vocabulary.sizes))}
    public = tiktoken.Encoding("public", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    texts = ["it's we'll 's\n's  x", "café 中文 12१ !?'ve", "a" * 3000, " " * 70 + " \tb ", "<|endoftext|>", "", None, "\U0001F600 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    encoded = byte_bpe.encode(docs, vocabulary)
    rows = {r.doc_id: r for r in encoded.collect()}
    for k, text in enumerate(texts):
        assert rows[k].tokens == public.encode_ordinary(text or "")
        assert ([0] + rows[k].ends)[-1] == len((text or "").encode())
    assert {r.doc_id: bytes(r.bytes).decode() for r in byte_bpe.decode(encoded, vocabulary).collect()} == {k: t or "" for k, t in enumerate(texts)}
    digests = {r.doc_id: r.decoded_sha256 for r in byte_bpe.round_trip(docs, vocabulary).collect()}
    assert digests == {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(texts)}
    assert byte_bpe.encode(odd, vocabulary).count() == 10 and byte_bpe.encode(empty, vocabulary).count() == 0


PAGE = """<html><head><title>T</title></head><body class="home page"><header class="site-header"><a href=/>Home</a><h2>My Site</h2></header>
<div id="cookie-notice">We use cookies. <button>OK</button></div><div class="sidebar"><p>Latest posts from our friends, long enough to look like prose.</p></div>
<div class="post-content"><h1>A title</h1><p>First para &amp; more&nbsp;text.</p><div class=advert>Buy this very good product now, buy it today, really.</div>
<p>Be.</p><ul><li>one<li>two</ul><form>Name <input> sign up</form></div><section id="comments"><p>I think that this article is excellent.</p></section></body>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y"), (3, "<p", "z"), (4, "", None)], "page_id bigint, html string, text2 string")
    found = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert found == {1: "A title\nFirst para & more text.\nBe.\none\ntwo", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title><noscript><img src=x></noscript><style>p {}</style>",
    "<head><title>T</title></head><body>", "<title>A <b>bold</b> title</title>"])
def test_main_text_without_the_end_of_the_head(start):
    text = "The first paragraph of a page that is long enough to be read as prose."
    for page in (f"{start}<p>{text}", f"{start}\n{text}", f"{start}<b>{text}</b>", f"<head><title>T<body>{text}", f"<title>T<p>{text}"):
        assert main_text.extract(page) == text


def test_main_text_keeps_sections_named_after_their_heading():
    text = "This paragraph of the article is long enough to be read as prose."
    kept = f'<h2 id="related-work">Related work</h2><p>{text}</p><section id="discussion"><h2>Discussion</h2><p>{text}</p></section>' \
           f'<div class="section" id="legal-status"><p>{text}</p></div>'
    links = '<h2>More</h2><ul><li><a href=/1>Another article of ours</a><li><a href=/2>Yet another article</a></ul>'
    others = (f'<section id="related">{links}</section><section id="x" class="comments"><p>{text}</p></section>'
              f'<section id="search" role="search"><p>{text}</p></section><div id="newsletter"><p>{text}</p></div>')
    assert main_text.extract(f"<body><article>{kept}{others}</article>") == f"Related work\n{text}\nDiscussion\n{text}\n{text}"
    assert main_text.extract(f'<body><h2 id="search-algorithms">Search algorithms</h2><p>{text} {text}</p>') == f"Search algorithms\n{text} {text}"


@pytest.mark.parametrize("wrapper", [
    '<div class="site-main has-sidebar">', '<div class="content no-sidebar">', '<article class="post category-legal">',
    '<article class="post tag-social-media">', '<div class="layout-with-sidebar">', "<form action=/>", '<section id="discussion">'])
def test_main_text_survives_wrappers_that_name_boilerplate(wrapper):
    text = "This only paragraph of the page is long enough to be read as prose."
    side = '<div class="sidebar"><p>Latest posts from our friends, long enough to look like prose.</p></div>'
    for page in (f"{wrapper}<p>{text}</p>", f"<body>{wrapper}<h1>A title</h1><p>{text}</p>{side}<form><p>Get all our news by mail, sign up here today.</p></form>"):
        assert main_text.extract(page) in (text, f"A title\n{text}")


def test_deeply_nested_pages_take_linear_time():
    import time
    def seconds(depth):
        start = time.process_time()
        assert main_text.extract("<div>word</foo>" * depth + "<p>The paragraph at the end of all this is long enough for prose.").endswith("prose.")
        return time.process_time() - start
    seconds(1000)
    assert seconds(16_000) < 12 * seconds(4000)


def test_main_text_keeps_formulas_in_their_sentence():
    notes = ('<annotation-xml encoding="MathML-Content"><apply><plus/><ci>n</ci><p>n</p></apply></annotation-xml>'
             '<annotation encoding="application/x-tex">\\frac{n}{2}</annotation>')
    page = (f'<article><p>Let <math class="inline"><semantics><mrow><mi>n</mi><mo>+</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>{notes}</semantics></math>'
            ' be the number of steps.</p><p>Here <math><mi>k</mi> is open.</p><p>The end.</p></article>')
    assert main_text.extract(page) == "Let n+1 2 be the number of steps.\nHere k is open.\nThe end."


def test_minimum_cut_is_minimal():
    import itertools
    import random
    draw = random.Random(3)
    for _ in range(200):
        n = draw.randint(1, 7)
        scores = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a in range(n) for b in range(a) if draw.random() < 0.5]
        cost = lambda side: sum(abs(s) for s, x in zip(scores, side) if (s > 0) != x) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost(side) for side in itertools.product([False, True], repeat=n))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_captures_are_judged_by_their_own_time(spark):
    changes = spark.createDataFrame(
        [("ads", "Example.com/", "block", "2024-01-10"), ("ads", "example.com", "remove", "2024-02-10"), ("ads", "example.com", "block", "2024-03-10"),
         ("good", "www.example.com/news", "allow", "2024-01-20"), ("ads", None, "block", "2024-01-01"), ("ads", "com", "remove", "2024-01-01")],
        "list string, entry string, action string, changed_at string")
    captures = [("http://example.com/", "2024-01-09", False), ("http://example.com/", "2024-01-10", True), ("https://a.b.EXAMPLE.com:80/x", "2024-02-09", True),
                ("http://example.com/", "2024-02-10", False), ("http://example.com", "2025-01-01", True), ("http://notexample.com/", "2024-01-15", False),
                ("http://www.example.com/news/1?q", "2024-01-25", False), ("http://www.example.com/newsy", "2024-01-25", True),
                (None, "2024-01-15", False), ("http://example.com/", None, False), ("no url", "2024-01-15", False)]
    rows = spark.createDataFrame([(k, u, t, "x") for k, (u, t, _) in enumerate(captures)] * 2, "page_id bigint, url string, fetched_at string, entry string")
    found = url_filters.filter_captures(rows, changes).collect()
    assert len(found) == 2 * len(captures)
    assert {r.page_id: r.blocked for r in found} == {k: b for k, (_, _, b) in enumerate(captures)}


def test_nearest_vectors_match_brute_force(spark):
    import numpy as np
    random = np.random.default_rng(2)
    vectors = random.standard_normal((3000, 12)) * random.uniform(0.5, 2, (3000, 1))
    vectors[7] = vectors[8]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, "id % 100 = 0", k=10, list_rows=200, block_rows=100).collect()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    wanted = {(q * 100, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1, kind="stable")[:, :10]) for v in row}
    assert len(found) == 300 and len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 270
    assert all(r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id]) for r in found)
    assert neighbours.nearest(table.limit(0), "id % 100 = 0").count() == 0
    assert neighbours.nearest(table.where("vec_id < 3"), "true", k=5).count() == 6
