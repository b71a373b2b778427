"""Columns of the documents that bear the names of helper columns survive."""

from playmart.llm import mixing, simhash

ROWS = [(1, "one two three four", "a", "x", 5), (2, "five six seven", "b", "y", 6), (3, None, None, None, None)]


def test_source_mix_keeps_clashing_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, base string, cut long")
    mixed = mixing.mix(docs, mixing.cycled_weights(docs))
    assert sorted(tuple(r) for r in mixed.select("doc_id", "base", "cut").collect()) == [
        (1, "x", 5), (2, "y", 6), (3, None, None)]


def test_near_duplicates_keep_clashing_columns(spark):
    docs = spark.createDataFrame([*ROWS, ROWS[0]], "doc_id long, text string, source string, _id string, _key long")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.select("doc_id", "_id", "_key").collect()) == [
        (1, "x", 5), (2, "y", 6), (3, None, None)]
