"""Encoding against the tokenizers library, which reads the same vocabulary file."""

import os
import random

import pytest
from tokenizers import Tokenizer as Reference

from playmart.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Reference.from_file(FILE)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def odd_texts():
    rng = random.Random(7)
    letters = "aabbcdeeefghiillmnoorsstttuuvy"
    made_up = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(60))
               for _ in range(150)]
    mixed = ["".join(rng.choices("aaahe'st 0127!?-<|>é\n\tßİΣσc", k=200)) for _ in range(150)]
    return [*made_up, *mixed, "", None, " \n", "aaaaaaa hahahaha !!!!!!!", "ΌΔΟΣ ΣΑΣ Σ", "İstanbul",
            "école café", "don't WE'LL they'd", "a\x1cb\x85c d e\x00f",
            "x<|endoftext|>y <|startoftext|> <|other|>", "漢字かな交じり文 👍🏽 ½²", "x" * 30_000,
            "".join(rng.choices(letters, k=20_000))]


def test_ids_and_decoding_equal_the_library(spark, reference):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)],
                               "doc_id long, text string, decoded string").repartition(3)
    rows = bpe.decode(bpe.encode(df, FILE), FILE).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == want, row.text and row.text[:80]
        assert row.decoded == reference.decode(want, skip_special_tokens=False)


def test_speculation_accepts_most_words_and_never_a_wrong_one():
    tokenizer = bpe._tokenizer(bpe._read(FILE))
    rng = random.Random(9)
    pairs = [(rng.choice(list(tokenizer.proposed.values())), rng.choice(list(tokenizer.proposed.values())))
             for _ in range(3000)]
    pairs = [(a, b) for a, b in pairs if not tokenizer.text[a].endswith("</w>")
             and tokenizer.text[b].endswith("</w>")]
    import numpy as np
    fits = tokenizer.compatible(np.array([a for a, _ in pairs]), np.array([b for _, b in pairs]))
    for (a, b), fit in zip(pairs, fits):
        merged = tokenizer.merge(tokenizer.text[a] + tokenizer.text[b].removesuffix("</w>"))
        assert fit == (merged == [a, b])


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, FILE).collect() == []
    nulls = spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert bpe.decode(nulls, FILE).first().decoded == ""
