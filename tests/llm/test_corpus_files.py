"""Manifest, token files and rearranged texts as the jobs return them, against plain Python."""

import math
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import jobs, merkle, middles, tokenfiles
from playmart.session import fresh_dir


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def documents(spark, source_dir):
    return jobs.table(spark, source_dir, "documents").collect()


@pytest.fixture(params=["sf_small", "sf_odd"])
def source_dir(request):
    return request.getfixturevalue(request.param)


# ------------------------------------------------------------------ manifest


def tree(leaves):
    """(root, proof of each leaf) by building whole levels; a proof lists (digests before, after)."""
    proofs, own, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, i in zip(proofs, own):
            proof.append(("", "".join(level[i + 1:i + 2])) if i % 2 == 0 else (level[i - 1], ""))
        own = [i // 2 for i in own]
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def leaf(row, added=0):
    n = row.n_chars if row.n_chars is None else row.n_chars + added
    values = [row.doc_id, row.source, row.lang, n, row.text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def test_manifest_equals_whole_trees(spark, source_dir):
    rows = documents(spark, source_dir)
    groups = defaultdict(list)
    for row in rows:
        groups[row.lang].append((row.doc_id is not None, row.doc_id, leaf(row), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    parts = [sorted(groups[g], key=lambda r: r[:3]) for g in names]
    trees = [tree([r[2] for r in part]) for part in parts]
    root, tops = tree([t[0] for t in trees])
    want = []
    for part, (subroot, proofs), top in zip(parts, trees, tops):
        for (_, doc_id, own, row), proof in zip(part, proofs):
            proof = proof + top
            off = zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 7 == 0
            end = leaf(row, 1 if off else 0)
            for before, after in proof:
                end = digest(before, end, after)
            want.append((doc_id, own, subroot, root, digest(*[b + a for b, a in proof]), end, end == root))
    got = [tuple(r) for r in jobs.dataset_manifest(spark, source_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[-1] for r in got) and not all(r[-1] for r in got)


def test_trees_of_several_subtrees(spark):
    sizes = {"a": 1, "b": 2, "c": 8, "d": 9, "e": 64, "f": 65, "g": 131, None: 5, "": 3}
    rows = [(g, i, digest(str(g), str(i)), "kept") for g, n in sizes.items() for i in range(n)]
    manifest = merkle.build(spark.createDataFrame(rows, "group string, key long, digest string, extra string"),
                            height=3)
    got = {(r.group, r.key): r for r in manifest.proofs().collect()}
    assert len(got) == len(rows)
    names = sorted(sizes, key=lambda g: (g is not None, g or ""))
    trees = [tree([digest(str(g), str(i)) for i in range(sizes[g])]) for g in names]
    root, tops = tree([t[0] for t in trees])
    assert manifest.root().first().root == root
    for g, (subroot, proofs), top in zip(names, trees, tops):
        for i, proof in enumerate(proofs):
            row = got[g, i]
            assert [tuple(p) for p in row.proof] == proof + top and row.subroot == subroot and row.extra == "kept"


def test_addresses_are_distinct_and_split_at_half_height():
    for levels in range(1, 12):
        at = np.concatenate([merkle.address(d, np.arange(1 << d), levels) for d in range(levels)])
        assert sorted(at.tolist()) == list(range(2 ** levels - 1))
    upper = np.concatenate([merkle.address(d, np.arange(1 << d), 8) for d in range(4)])
    assert sorted(upper.tolist()) == list(range(15))


def test_empty_dataset_has_no_root(spark):
    manifest = merkle.build(spark.createDataFrame([], "group string, key long, digest string"))
    assert manifest.root().collect() == [] and manifest.proofs().collect() == []


# ------------------------------------------------------------------ token files


def test_packed_ids_come_back_whole_and_in_windows():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 5000):
        for top in (1, 2, 50_000, 2**32):
            ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
            if n:
                ids[rng.integers(0, n, n // 20)] = 2**32 - 1
            packed = tokenfiles.pack(ids)
            assert (tokenfiles.unpack(packed) == ids).all()
            for _ in range(5):
                i, j = sorted(rng.integers(0, n + 1, 2))
                assert (tokenfiles.unpack(packed, i, j) == ids[i:j]).all()


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.full(256, 1000, np.uint32) + np.arange(256, dtype=np.uint32) % 16
    spiked = ids.copy()
    spiked[::40] = 49_000
    assert len(tokenfiles.pack(spiked)) == len(tokenfiles.pack(ids)) + 5 * 7


def test_token_files_hold_every_document_in_order(spark, source_dir):
    library = Tokenizer.from_file(jobs.tokenizer_file())
    library.no_truncation()
    library.no_padding()
    want = defaultdict(list)
    for row in documents(spark, source_dir):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        want[row.doc_id].append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    rows = sorted(jobs.token_files(spark, source_dir).collect(), key=lambda r: r.start)
    start = 0
    for row in rows:
        assert row.start == start
        want[row.doc_id].remove((row.n_tokens, row.ids_crc32))
        start += row.n_tokens
    assert not any(want.values())
    keys = [-math.inf if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)


def test_words_of_many_pieces_equal_the_library():
    from test_bpe import FILE, odd_texts

    own = tokenfiles.WordTokenizer(tokenfiles.bpe._read(FILE))
    for text, ids in zip(odd_texts(), own.encode(odd_texts())):
        assert ids.tolist() == own.library.encode(text or "", add_special_tokens=False).ids


def test_only_characters_that_python_may_not_know_are_composed_twice():
    from test_bpe import FILE

    own = tokenfiles.WordTokenizer(tokenfiles.bpe._read(FILE))
    # Made-up words: capitals, accents of their own, a joiner, a private and an unassigned character.
    for text in ("ÉTÉ e\u0301te\u0301 İx naïve's 12,5", "a\u200db \ue000X \U0001fbfaÄ", "\U00010d50\U00010d51 Ab"):
        expected = own.library.encode(text, add_special_tokens=False).ids
        assert own.encode([text])[0].tolist() == expected
    own.known.clear()
    own.library = None
    assert len(own.encode(["Printable words, ÉTÉ"])[0])


def test_no_documents_give_no_tokens(spark):
    path = fresh_dir(spark, "no-tokens")
    tokenfiles.write(spark.createDataFrame([], "doc_id long, text string"), path, jobs.tokenizer_file(), 1)
    assert tokenfiles.read(spark, path).collect() == []


# ------------------------------------------------------------------ fill in the middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text):
    units = UNIT.findall(text)
    h = [int(digest("42:", "" if doc_id is None else str(doc_id))[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_is_rearranged_by_the_rule(spark, source_dir):
    want = []
    for row in documents(spark, source_dir):
        *how, output = rearranged(row.doc_id, row.text or "")
        want.append((row.doc_id, *how, digest(output), digest(row.text or "")))
    got = [tuple(r) for r in jobs.fill_in_middle(spark, source_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_odd_texts_and_clashing_columns(spark):
    # Made-up texts: white space of other kinds, characters beyond 16 bits, marks, very long words.
    texts = ["", None, " ", "a", " a ", "　x y\x1c z\n", "a <P> b", "<", "x <", "> <P", "𝒳 é " * 900,
             "w" * 9000 + " " * 5000 + "v" * 9000, "same words again and " * 2000]
    rows = [(i, t, "old", "kept") for i in range(40) for t in texts]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string, whole string").repartition(3)
    made = middles.fill_in_middle(df)
    assert made.columns == ["doc_id", "text", "whole", "n", "form", "prefix_chars", "middle_chars", "output"]
    forms = set()
    for row in made.withColumn("back", middles.restored(F.col("output"), F.col("form"))).collect():
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == rearranged(
            row.doc_id, row.text or "")
        assert row.back == (row.text or "") and row.whole == "kept"
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}
    assert middles.fill_in_middle(df.limit(0)).collect() == []


def test_copied_passages_give_equal_chunks():
    words = [f"w{i * i % 977}" for i in range(3000)]
    passage = " ".join(words)
    seen = middles.Words()
    for start in ("", "another start ", "x" * 77):
        seen.all_cuts([start + passage], [(5, 9)])
    alone = middles.Words()
    alone.all_cuts([passage], [(5, 9)])
    assert len(seen.known) <= len(alone.known) + 6
