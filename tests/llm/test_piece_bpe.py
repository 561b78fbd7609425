"""Merge-type pieces against the public library. All texts here are made up."""

import hashlib
import random

import numpy as np
import pytest

from hydrogrid.llm import piece_bpe

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def vocabulary():
    return piece_bpe.Vocabulary.load()


def _texts():
    draw = random.Random(1)
    signs = "aab bcdet  the▁\n\t.,01é中ß\U0001F600́ａ<>s/"
    return ["".join(draw.choice(signs) for _ in range(draw.randint(0, draw.choice([5, 30, 300])))) for _ in range(3000)] \
        + ["a" * 5000, " " * 777, "ab" * 900, "▁" * 40, "</s><s><unk><0x41>", "", None, " \n\t"]


def test_tokens_and_texts_equal_those_of_the_library(spark, vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    wanted = library.encode([t or "" for t in texts])
    encoded = piece_bpe.encode(docs, vocabulary)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == dict(enumerate(wanted))
    assert {r.doc_id: r.text for r in piece_bpe.decode(encoded, vocabulary).collect()} == dict(enumerate(library.decode(wanted)))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: tuple(r)[1:] for r in piece_bpe.round_trip(docs, vocabulary, compare_every=1).collect()} == \
        {k: (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)), True) for k, ids in enumerate(wanted)}


def test_any_ids_decode_as_in_the_library(vocabulary):
    library, draw = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model), random.Random(2)
    one = lambda: draw.choice([0, 1, 2, draw.randint(3, 258), draw.randint(3, 258), 28705, 259, draw.randint(259, 31999)])
    for _ in range(20_000):
        ids = [one() for _ in range(draw.randint(0, 8))]
        assert vocabulary.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def test_clashing_columns_null_tokens_and_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([(1, "one", "x", "y"), (1, "one", "x", "y"), (None, None, None, None)], "doc_id int, body string, Tokens string, text string")
    encoded = piece_bpe.encode(docs, vocabulary, "body")
    assert encoded.columns == ["doc_id", "text", "tokens"] and sorted(len(r.tokens) for r in encoded.collect()) == [0, 1, 1]
    decoded = piece_bpe.decode(encoded, vocabulary)
    assert decoded.columns == ["doc_id", "text"] and sorted(r.text for r in decoded.collect()) == ["", "one", "one"]
    nulls = spark.createDataFrame([(1, None), (2, [])], "id int, tokens array<int>")
    assert {r.id: r.text for r in piece_bpe.decode(nulls, vocabulary).collect()} == {1: None, 2: ""}
    assert piece_bpe.encode(docs.limit(0), vocabulary, "body").count() == 0
    assert piece_bpe.round_trip(docs.limit(0), vocabulary, text_col="body").count() == 0


def test_every_part_is_compared_with_the_library(spark, vocabulary):
    changed = piece_bpe.Vocabulary(vocabulary.model)
    changed.joined = changed.joined.copy()
    changed.joined[changed.joined == changed.joined[0]] = changed.joined[1]  # merges its first pair wrongly, for the test
    pair = vocabulary.data[vocabulary.starts[vocabulary.joined[0]]:][:vocabulary.sizes[vocabulary.joined[0]]].tobytes().decode()
    texts = [f"0 1 2 3 4 5 6 7 8 9 {'x ' * k}{pair}" for k in range(9)] + ["0 1 2"]
    for k, text in enumerate(texts):  # one document at a time, so that the part stands at another place each time
        docs = spark.createDataFrame([(k, " ".join(map(str, range(10, 10 + k))) + " " + text)], "doc_id bigint, text string")
        wanted = piece_bpe.encode(docs, changed).first().tokens == piece_bpe.encode(docs, vocabulary).first().tokens
        assert piece_bpe.round_trip(docs, changed).first().agrees == wanted == (k == 9)
