"""The corpus operators applied to a folder of tables, one Parquet each.

Every function takes ``(spark, folder)`` and returns a DataFrame over the
whole table.  Tokenizer files lie in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import (
    filter_audit,
    jaccard,
    language,
    licenses,
    main_text,
    neighbours,
    outliers,
    packing,
    quality,
    simhash,
    token_store,
    trie_bpe,
    vector_codes,
)
from chainloom.session import new_work_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def robust_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether limits and the robust distance let it pass."""
    return outliers.reject_outliers(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice found in the documents, with its place and coverage."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, radius=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents; a checksum stands for each piece's ids."""
    pieces = packing.token_pieces(docs, tokenizer_file(BYTE_BPE), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def trie_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    docs = _table(spark, folder, "documents")
    return trie_bpe.encode_texts(docs, tokenizer_file(WORD_BPE), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids in compressed files, read them back and sum up each document."""
    path = new_work_path(spark, "tokens")
    token_store.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file(BYTE_BPE), END_ID)
    return token_store.read_token_files(spark, path, value=F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.filter(~held_out))
    return language.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(docs)).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct word shingles of every document, and the group of similar documents it belongs to."""
    return jaccard.similar_groups(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def vector_part_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a short code, with its error, that of its label, and a checksum of the codebooks."""
    coded, books = vector_codes.encode_vectors(_table(spark, folder, "embeddings"))
    digest = F.lit(books.digest() if books else None).cast("string")
    return coded.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes at each step of every order, per source."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
