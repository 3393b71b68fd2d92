"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from animelake.llm.line_dedup import drop_repeated_lines
from animelake.llm.mixing import mix_documents
from animelake.llm.packing import pack_documents, read_tokenizer
from animelake.llm.simhash import drop_near_copies
from animelake.llm.storage import read_documents, stored
from animelake.llm.toxicity import drop_toxic, held_out, train_toxicity
from animelake.session import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the ``labels`` table scores below 0.7."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    return drop_toxic(docs, train_toxicity(docs, labels))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has; emptied documents stay as rows."""
    return drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return drop_near_copies(docs, shingle=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences of 2,048 tokens."""
    return pack_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing what each one keeps."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
