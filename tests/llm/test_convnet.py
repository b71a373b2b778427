"""The network learns to tell prose from junk it has not seen, and scores odd texts."""

import random

import numpy as np

from playmart.llm import convnet

SCHEMA = "doc_id long, text string, score string"


def made_up_documents(first, n):
    """Invented sentences, and as many texts of symbols or of one word again and again."""
    rng = random.Random(first)
    words = "the a small river house walks under bright old stone and finds many quiet letters".split()
    rows, labels = [], []
    for i in range(first, first + n):
        size = rng.randint(20, 200)
        if i % 2:
            text = " ".join(rng.choices(words, k=size)).capitalize() + "."
        elif i % 4:
            text = "".join(rng.choices("#$%&*<>|0123456789 ", k=5 * size))
        else:
            text = (rng.choice(words) + " ") * size
        rows.append((i, text, "x"))
        labels.append((i, i % 2))
    return rows, labels


def trained(spark):
    rows, labels = made_up_documents(0, 400)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return convnet.train(docs, spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, quality int"))


def test_unseen_documents_are_told_apart_and_odd_texts_have_scores(spark):
    network = trained(spark)
    rows, labels = made_up_documents(1001, 200)
    odd = [(1, None, "x"), (2, "", "x"), (None, "a", None), (4, "word " * 400_000, "x"), rows[0]]
    got = convnet.score(spark.createDataFrame(rows + odd, SCHEMA), network).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    truth = dict(labels)
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in got[:len(rows)]]) > 0.95
    assert got[-1].score == got[0].score
    again = trained(spark)
    assert all(np.array_equal(a, b) for a, b in zip(network.parts(), again.parts()))


def test_scores_do_not_depend_on_the_texts_beside_them():
    network = convnet.Network.start(np.random.default_rng(3), 0.5)
    rng = random.Random(8)
    texts = ["".join(rng.choices("abc é\n", k=k)) for k in (0, 1, 119, 120, 121, 248, 249, 5000, 20_000)]
    alone = [network.score([t])[0] for t in texts]
    assert np.allclose(network.score(texts), alone, atol=1e-5)


def test_whole_texts_count():
    network = convnet.Network.start(np.random.default_rng(3), 0.5)
    start = "some words " * 3000
    assert network.score([start + "#$%&" * 3000])[0] != network.score([start + "more text" * 1000])[0]


def test_without_two_classes_the_share_is_the_score(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d", "x")], SCHEMA)
    for labels, want in ([], 0.5), ([(1, 1), (2, 1)], 0.75):
        network = convnet.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert np.allclose([r.score for r in convnet.score(docs, network).collect()], want)
    assert convnet.score(docs.limit(0), network).collect() == []


def test_a_product_has_the_same_rows_in_every_batch():
    rng = np.random.default_rng(6)
    rows, weights = rng.normal(size=(500, 24)), rng.normal(size=(24, 16))
    whole = convnet.product(rows, weights)
    assert np.allclose(whole, rows @ weights)
    assert all(np.array_equal(convnet.product(rows[:n], weights), whole[:n]) for n in (1, 2, 3, 7, 64, 499))
