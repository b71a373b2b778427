"""Corpus jobs over a folder of tables: each takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (bpe, chat, convnet, merkle, middles, mixing, outliers, passages, pseudonyms,
                          simhash, suffixes, tokenfiles, topk)
from playmart.session import fresh_dir

PSEUDONYM_KEY = "spark.playmart.pseudonymKey"
ACCEPTED = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key. Without one a fixed, public key is used, which links equal
    values but hides them from nobody who reads this code."""
    return spark.conf.get(PSEUDONYM_KEY, "public")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed to weights 3, 1 and 2 in turn and
    the mix is half as large again as the corpus."""
    docs = table(spark, source_dir, "documents")
    mixed = mixing.mix(docs, mixing.cycled_weights(docs), share=1.5, limit=2)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies")


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.pseudonymize(table(spark, source_dir, "documents"), pseudonym_key(spark))


def held_out() -> Column:
    """Documents whose labels are never learnt from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_network(spark: SparkSession, source_dir: str) -> convnet.Network:
    labels = table(spark, source_dir, "labels").where(~held_out())
    return convnet.train(table(spark, source_dir, "documents"), labels)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of good quality, learnt from the labelled ones."""
    scored = convnet.score(table(spark, source_dir, "documents"), quality_network(spark, source_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, tokenizer_file()).drop("text")
    both = bpe.decode(coded, tokenizer_file())
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
                       .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, source_dir, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def training_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged conversations that no longer one continues, as marked-up training texts."""
    return chat.render(chat.longest_snapshots(table(spark, source_dir, "conversations")))


def role_marked_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged conversation that no longer one continues, once, in plain role markup. Rows that lack
    their turn number, role or text are left out."""
    turns = table(spark, source_dir, "conversations").dropna(subset=["turn", "role", "text"])
    return chat.render_by_role(chat.longest_snapshots(turns))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether rules and its peers let it stay."""
    return outliers.judge(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = topk.whole_vectors(table(spark, source_dir, "embeddings"))
    found = topk.nearest(vectors.where("id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repeated strings of 400 bytes take from each document, with a digest of what stays."""
    cut = suffixes.without_repeats(table(spark, source_dir, "documents"), width=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with each other, edits included."""
    return passages.shared_passages(table(spark, source_dir, "documents"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's proof in the corpus manifest, and whether its present content still passes.

    As a drill, one in seven documents is checked with a character count that is off by one.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, source_dir, "documents").select(*columns)
    off = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 0
    found = docs.withColumn("leaf", merkle.row_digest(columns)).withColumn(
        "n_chars", F.when(off, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    manifest = merkle.build(found.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"),
                                         F.col("leaf").alias("digest"), merkle.row_digest(columns).alias("found")))
    # The root is one row.
    proven = manifest.proofs().join(F.broadcast(manifest.root()))
    return proven.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.folded(F.col("found"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids, each with an end id, to compact files, and report from these
    where each document starts, how long it is and a checksum of its ids."""
    path = fresh_dir(spark, "token-files")
    tokenfiles.write(table(spark, source_dir, "documents"), path, tokenizer_file(), end_id=1)
    return tokenfiles.read(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens",
                                               F.crc32("ids").alias("ids_crc32"))


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the new text
    and of the original rebuilt from it."""
    made = middles.fill_in_middle(table(spark, source_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(middles.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
