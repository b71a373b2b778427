"""From raw documents to training tokens, in stages that each read what the last one wrote.

``STAGES`` lists (name, function); a function takes (spark, docs, source_dir) and returns the
documents it keeps, with the columns of the documents table (the last one adds token ids).
``source_dir`` holds the corpus tables, of which only the labels are read besides ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, convnet, jobs, mixing, pseudonyms, simhash
from playmart.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, rejects."""
    labels = jobs.table(spark, source_dir, "labels").where(~jobs.held_out())
    scored = convnet.score(docs, convnet.train(docs, labels), score_col="_score")
    return scored.where(F.col("_score") >= jobs.ACCEPTED).drop("_score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; the character count follows the new text."""
    hidden = pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark), count_col="_found")
    return hidden.withColumn("n_chars", F.length("text").cast("long")).drop("_found")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources' words meet their target weights."""
    mixed = mixing.mix(docs, mixing.cycled_weights(docs), share=1.5, limit=2)
    return mixing.repeated(mixed).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = jobs.table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
