"""Removal of repeated strings against a direct count of all of them."""

import random
from collections import Counter

from playmart.llm import suffixes


def brute(texts, width):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + width] for r in raw for i in range(len(r) - width + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - width + 1):
            if seen[r[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), runs, bytes(c for c, g in zip(r, gone) if not g)))
    return sorted(out)


def corpus(rng):
    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))

    passages = [words(n) for n in (12, 20, 30, 60)]
    texts = [None, "", "short", "a" * 150, "ab" * 90, words(80)]
    for _ in range(60):
        parts = [words(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 2)
            parts += [passage[cut:], words(rng.randint(0, 25))]
        texts.append(" ".join(parts))
    return texts + texts[20:26]


def test_exactly_the_repeated_strings_go(spark):
    for seed, width in ((1, 40), (2, 64)):
        texts = corpus(random.Random(seed))
        df = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)],
                                   "doc_id long, text string, row string").repartition(4)
        got = suffixes.without_repeats(df, width).collect()
        assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute(texts, width)


def test_loser_tree_merges_runs_with_common_lengths():
    rng = random.Random(3)
    runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(n))
            for n in (0, 1, 30, 17, 5)]
    coded = [iter([(c, x[c:]) for c, x in zip([0] + [suffixes.shared(a, b) for a, b in zip(r, r[1:])], r)])
             for r in runs]
    merged = list(suffixes.LoserTree(coded))
    texts = [t for _, _, t in merged]
    assert texts == sorted(t for r in runs for t in r)
    assert [n for _, n, _ in merged][1:] == [suffixes.shared(a, b) for a, b in zip(texts, texts[1:])]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.without_repeats(empty).collect() == []
