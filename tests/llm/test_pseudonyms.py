"""Pseudonyms keep formats and links and leave other text alone. All personal data here is
made up for the test."""

import re
from datetime import date

from pyspark.sql import functions as F

from playmart.llm import pseudonyms as p

VALUES = ["4111111111111111", "4785380592391139", "5500 0000 0000 0004", "+1 (017) 555-7713",
          "555-123-4567", "123-45-6789", "137.187.58.226", "8.8.8.8", "1984-02-29", "31.12.1999",
          "12/31/1999", "ana.b@mail7.example.com", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
          "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "25/12/1985", "3782 822463 10005",
          "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def changed(spark, texts, key="k"):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string").repartition(3)
    return {r.doc_id: r for r in p.pseudonymize(df, key).collect()}


def test_values_change_within_their_format(spark):
    rows = changed(spark, VALUES)
    for i, value in enumerate(VALUES):
        new = rows[i].text
        assert rows[i].n_replaced == 1 and new != value, value
        if "@" in value:
            assert re.fullmatch(r"user[0-9a-f]{12}@example\.invalid", new)
        elif "." in value and value.count(".") == 3:
            assert all(0 <= int(x) <= 255 for x in new.split("."))
        elif len(value) < 40:
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value)
        else:
            assert re.fullmatch("[0-9a-f]{40}", new.lower()) and new.isupper() == value.isupper()
    assert luhn(rows[0].text) and luhn(rows[2].text)
    assert date.fromisoformat(rows[8].text)
    assert int(rows[14].text[:2]) > 12 and luhn(rows[15].text)
    for i in (16, 17):
        account = rows[i].text.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_equal_values_stay_linked_and_the_key_matters(spark):
    texts = [f"The first {v}, then ###{v}$$$ und {v}." for v in VALUES] + VALUES
    rows = changed(spark, texts)
    other = changed(spark, texts, "another")
    for i in range(len(VALUES)):
        new = rows[len(VALUES) + i].text
        assert rows[i].text == f"The first {new}, then ###{new}$$$ und {new}."
        assert rows[i].n_replaced == 3
        assert other[i].text != rows[i].text


def test_permutations_never_merge_values(spark):
    pairs = spark.range(7 * 11).select((F.col("id") % 7).alias("l"), F.floor(F.col("id") / 7).alias("r"))
    out = pairs.select(p.permuted(F.col("l"), F.col("r"), F.lit(7), F.lit(11), F.lit("x"), "k").alias("s"))
    assert {(r.s.a, r.s.b) for r in out.collect()} == {(a, b) for a in range(7) for b in range(11)}
    for width in (2, 3):
        digits = spark.range(10 ** width).select(F.lpad(F.col("id").cast("string"), width, "0").alias("d"))
        assert digits.select(p.permuted_digits(F.col("d"), "k")).distinct().count() == 10 ** width
    days = spark.range(3000).select(F.date_format(F.date_add(F.lit("1990-01-01").cast("date"),
                                                             F.col("id").cast("int")), "yyyy-MM-dd").alias("d"))
    assert days.select(p.pseudonym(F.col("d"), "k")).distinct().count() == 3000
    slashed = days.selectExpr("explode(array(date_format(d, 'dd/MM/yyyy'), date_format(d, 'MM/dd/yyyy'))) d").distinct()
    assert slashed.select(p.pseudonym(F.col("d"), "k")).distinct().count() == slashed.count()


def test_other_text_stays(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "Version 2.0, 1999 to 2004; 3,000,000 rows", "", None,
             "  \n", "a@b", "1.2.3.4.5", "2021-13-45", "word " * 50_000,
             "9807915762804490", "ISBN 9780306406158", "at 1700000000000 ms", "order 1234 5678 9012 3456",
             "DE88370400440532013000", "99/99/1985", "1234 567890 12345", "01/02/1700", "2190-01-01"]
    rows = changed(spark, texts)
    for i, text in enumerate(texts):
        assert rows[i].text == text
        assert rows[i].n_replaced == 0


def test_cards_are_found_among_other_groups(spark):
    rows = changed(spark, ["2024 4111 1111 1111 1111 5500-0000-0000-0004 1234", "4111 1111 1111 1111"])
    year, one, two, rest = re.fullmatch(r"(\d{4}) ([\d ]{19}) ([\d-]{19}) (\d{4})", rows[0].text).groups()
    assert (year, one, rest) == ("2024", rows[1].text, "1234") and luhn(one) and luhn(two)
    assert two != "5500-0000-0000-0004" and rows[0].n_replaced == 2


def test_runs_without_python(spark):
    df = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = p.pseudonymize(df, "k")._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
