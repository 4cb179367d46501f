"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is
written and read back before the next one starts.  All but the last return
the columns of ``documents``.

    spark-submit --py-files ledgerline.zip corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_duplicates, languages, mixing, near_duplicates, packing
from ledgerline.llm.queries import MIX_WEIGHTS, RANKS_FILE
from ledgerline.session import materialize


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told, with it where none is given; texts that are null or without letters go."""
    return languages.drop_unidentified(docs, docs, label="lang")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the sources' weights ask for."""
    return mixing.repeat_documents(docs, MIX_WEIGHTS, share=1.0, max_epochs=2.0)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of up to 2,048 token ids, with the documents in each."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language", with_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
