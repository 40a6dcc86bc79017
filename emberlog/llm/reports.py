"""Reports over the text tables below a folder: functions of ``(spark, root)``.

They run the jobs of this package over whole tables and reduce texts, ids and
files to columns that can be compared from run to run. Tokenizer files come
from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.llm import inner_products, language, middle, mixing, packing, repeats, shards, simhash, surrogates, token_files, vector_graph
from emberlog.llm.storage import new_folder

TOKENIZER = "word_bpe_49k.json"
#: Sources weigh so much in turn; the mix holds 1.5 times all words, and no source more than twice its own.
WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2.0
SHARDS = 24


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select(*columns)


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out() -> Column:
    """A quarter of all documents, by checksum of the id; models never learn from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, with the quarter that the model didn't learn from marked."""
    docs = documents(spark, root, "doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out()))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    pieces = packing.packed(documents(spark, root, "doc_id", "text"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids as read back from token files, as position, number and checksum."""
    folder = new_folder(spark, "tokens")
    files = token_files.write_token_files(documents(spark, root, "doc_id", "text"), folder, tokenizer_path())
    return token_files.read_token_files(files, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(documents(spark, root, "doc_id", "text"), shingle_words=3, distance=3)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = documents(spark, root, "doc_id", "text", "source")
    return mixing.with_copies(docs, WEIGHTS, SHARE, MOST).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def highest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 other vectors with the highest integer inner products, for every 20th vector."""
    return inner_products.highest_products(embeddings(spark, root), F.col("vec_id") % 20 == 0, k=20, scale=64)


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors that are linked by a cosine of 0.95 or more."""
    return vector_graph.near_duplicate_vectors(embeddings(spark, root), least=0.95)


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data and secrets replaced, and how many were."""
    return surrogates.with_surrogates(documents(spark, root, "*"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    left = repeats.without_repeats(documents(spark, root, "doc_id", "text"), length=100)
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def documents_with_middle_last(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with checksums of the new text and of the one rebuilt from it."""
    found = documents(spark, root, "doc_id", "text").withColumn("new", middle.middle_last("text", "doc_id"))
    return found.select("doc_id", F.col("new.lines").alias("n"), "new.form", "new.prefix_chars", "new.middle_chars", "new.output_sha256",
                        F.sha2(middle.middle_restored("new.output", "new.form"), 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document among 24 shards, and its shard once there are 25."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, root, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shards.with_shards(docs, "doc_id", SHARDS).withColumn("grown_shard", shards.jump_shard("doc_id", SHARDS + 1))
