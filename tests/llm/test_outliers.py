"""Text statistics against plain counting, and rejection of planted junk."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import outliers

SPACE = r"[\x20\x09-\x0D]+"


def counted(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def corpus():
    rng = random.Random(8)
    words = ["the", "of", "Élan", "river", "stone", "walk", "green", "seven", "often", "cloud"]
    words += ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    rows = [(0, None, None, None), (1, "", "en", "a"), (2, "a a a a a a", "en", "a"),
            (3, "x y z\nx y z\n \n\t\nq x y z", None, "b"), (4, "a b c a b c b c a b", "en", None)]
    for i in range(5, 405):
        text = rng.choices(words, k=rng.randint(55, 400))
        if i % 7 == 0:
            text = [w + rng.choice(["###", "$$$"]) for w in text]
        rows.append((i, re.sub("(stone|cloud) ", r"\1.\n", " ".join(text)), rng.choice(["en", None]),
                     rng.choice("ab")))
    return rows


def test_statistics_and_verdicts(spark):
    rows = corpus()
    df = spark.createDataFrame([(*r, 1) for r in rows],
                               "doc_id long, text string, lang string, source string, distance int")
    got = {r.doc_id: r for r in outliers.judge(df.repartition(4)).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        r, want = got[i], counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert r.base_failed == failed
        assert r.kept == (not failed and (i < 5 or i % 7 != 0)), i


def test_core_ignores_a_fifth_of_outliers(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(0, 1, (2000, 6))
    points[:400] += 15
    df = spark.createDataFrame([("s", float(rng.random()), *map(float, p)) for p in points],
                               ["scope", "place", *[f"x_{i}" for i in range(6)]])
    row = outliers.core_estimates(df).first()
    assert all(abs(row[f"m_{i}"]) < 0.2 for i in range(6))
    assert all(0.6 < row[f"c_{i}_{i}"] < 1.5 for i in range(6))


def test_junk_copied_into_a_third_of_a_source_is_rejected(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(55, 400))), "en", "a") for i in range(400)]
    junk = " ".join(w + "$$$" for w in rng.sample(words, 90))  # made up for the test
    rows += [(i, junk, "en", "a") for i in range(400, 600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = outliers.judge(df.repartition(4)).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == set(range(400))


def test_whitening_inverts_the_covariance(spark):
    base = np.random.default_rng(5).normal(size=(6, 6))
    c = base @ base.T + np.eye(6)
    row = {f"c_{i}_{j}": float(c[i, j]) for i, j in outliers.PAIRS}
    out = outliers._whitened(spark.createDataFrame([row])).first()
    w = np.zeros((6, 6))
    for i, j in outliers.PAIRS:
        w[i, j] = out[f"w_{i}_{j}"]
    assert np.allclose(w @ c @ w.T, np.eye(6))
    assert np.isclose(2 * out.log_det, np.linalg.slogdet(c)[1])


def test_empty_table_and_no_python(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert outliers.judge(df).where(F.lit(True)).collect() == []
    assert not re.search("Python|Pandas|Arrow", outliers.judge(df)._jdf.queryExecution().toString())
