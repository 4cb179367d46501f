"""The corpus operators applied to the tables of one data folder.

Each function takes ``(spark, data_dir)``, reads ``documents.parquet`` or
``embeddings.parquet`` there and returns one operator's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import inner_products, language_model, languages, licenses, mixing, packing, personal_data, token_alignment, token_counts, vector_codes
from ledgerline.llm import exact_duplicates as exact
from ledgerline.llm import near_duplicates as near
from ledgerline.llm import vector_duplicates as vectors

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
MIX_WEIGHTS = [5, 2, 1]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with cosine 0.93 or more."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.93)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are at least 0.75 alike."""
    return near.near_duplicates(documents(spark, data_dir))


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text in any ASCII letter case, and the one that stays."""
    return exact.exact_duplicates(documents(spark, data_dir)).withColumnRenamed("digest", "text_sha256")


def _share(modulus: int, remainder: int):
    """Whether a document falls into one of ``modulus`` parts by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from four fifths of them."""
    return language_model.score_texts(documents(spark, data_dir), held_out=_share(5, 1))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), 2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of 150 % of all words takes of each document, sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_sources(documents(spark, data_dir), MIX_WEIGHTS, share=1.5, max_epochs=2.0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the labels of three quarters of them."""
    docs = documents(spark, data_dir).withColumn("held_out", F.coalesce(_share(4, 2), F.lit(False)))
    found = languages.identify_languages(docs, docs.where("NOT held_out"))
    return found.select("doc_id", F.coalesce(_share(4, 2), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return token_counts.count_tokens(documents(spark, data_dir), vocabulary)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, with a digest of what the exact patterns find."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in the documents, with coverage and span."""
    return licenses.find_licenses(documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual their id pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(documents(spark, data_dir), os.path.join(folder, RANKS_FILE), os.path.join(folder, PIECES_FILE))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as eight codes of two hexadecimal digits each, with the squared error."""
    coded = vector_codes.compress_vectors(embeddings(spark, data_dir))
    return coded.withColumn("codes", F.expr("concat_ws('', transform(codes, c -> lpad(lower(hex(c)), 2, '0')))")).withColumnRenamed("codes", "code")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return inner_products.top_inner_products(embeddings(spark, data_dir), F.col("vec_id") % 50 == 0)
