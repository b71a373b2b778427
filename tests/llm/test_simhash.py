"""Near-duplicate groups against brute force over all pairs of fingerprints."""

import random

import numpy as np
import xxhash

from playmart.llm import simhash


def brute_fingerprint(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    spans = [words[i:i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_bk_forest_finds_every_pair_within_the_radius():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    value = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 30).astype(np.uint64))
                                      for _ in range(6)] + [base]))
    shard = np.arange(len(value)) % 2
    forest = simhash.BKForest(shard, value)
    found = {(int(q), int(m)) for a, b in forest.search(shard, value, 3) for q, m in zip(a, b)}
    wanted = {(i, j) for i in range(len(value)) for j in range(len(value))
              if shard[i] == shard[j] and int(value[i] ^ value[j]).bit_count() <= 3}
    assert found == wanted


def documents():
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(300)]
    rows = [(None, "null id text here"), (500, None), (501, ""), (502, " \t\n"), (503, "One"),
            (504, "one"), (505, "Two  words"), (505, "Two  words"), (506, None)]
    for i in range(40):
        text = [rng.choice(words) for _ in range(200)]
        rows.append((i * 5 + 4, " ".join(text)))
        rows.append((i * 5 + 3, "\n".join(text).upper() if i % 3 == 0 else " ".join(text)))
        text[rng.randrange(200)] = "changed"
        rows.append((i * 5 + 2, " ".join(text)))
    return rows


def test_groups_match_brute_force(spark):
    rows = documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows],
                               "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(df).collect()
    assert len(got) == len(rows)
    prints = {(i, brute_fingerprint(t)) for i, t in rows}
    groups = brute_groups(sorted({p for _, p in prints}))
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[groups[p]] = min(i, smallest.get(groups[p], i))
    wanted = {(i, p, smallest.get(groups[p])) for i, p in prints}
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got} == wanted


def test_small_chunks_give_the_same_groups(spark):
    rng = random.Random(5)
    values = {0}
    while len(values) < 120:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(30)) ^ (1 << rng.randrange(30)))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.component for r in simhash.fingerprint_groups(df, chunk=7).collect()}
    groups = brute_groups(sorted(values))
    assert {v: got.get(v, v) for v in values} == groups


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_per_group(df)
    groups = {(r.component_id, r.component_key) for r in simhash.near_duplicates(df).collect()}
    assert kept.columns == ["doc_id", "text"]
    assert kept.count() == len(groups)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.keep_one_per_group(empty).collect() == []
