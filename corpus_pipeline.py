"""Clean, deduplicate, mix and pack a document table for language-model training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from ledgerlens.llm.common import read_table
from ledgerlens.session import run_id, shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and, where labels teach languages, those that fit none.

    NULL text goes too. Rows without a key, repeated rows and all other columns stay as they are.
    """
    # The other columns travel in a struct, where none can clash with the prediction's; the text is by far the largest.
    others = [name for name in docs.columns if name.lower() != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), "text")
    # A text that is dropped scores 0, with or without known languages.
    found = language_id.identify(rows, language_id.train(docs), reject=True)
    return found.where("score > 0").select(*[F.col("row")[name].alias(name) if name in others else F.col("text").alias(name)
                                             for name in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    return exact_dedup.mark_copies(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs.

    Documents without a word or a key stay, and so do repeated rows of the one that is kept.
    """
    others = (jaccard_join.similar_texts(docs, size=5, percent=80)
              .where("doc_id <> component_id").select("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``mix_order``, the place of each document in a mix that lifts small sources.

    Files are not read again in the order they were written, so the order is kept as a column.
    """
    return mixing.mix_sources(docs).select(*docs.drop("mix_order").columns, "mix_order")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix in its order and pack it into sequences of 4096 tokens, numbered in that order."""
    return packing.pack(docs.orderBy("mix_order"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    Each stage's result is written under the shared folder and read again by the next,
    so a lost executor costs part of one stage at most.
    """
    docs, root = read_table(spark, folder, "documents"), shared_dir(spark, "corpus", run_id())
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
