"""Preparation of a corpus for language-model training: known languages, no copies, packed windows.

Each stage takes the documents that the one before it kept, and is stored before
the next begins, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harborlens.llm.exact_dedup import keep_last_of_equal_texts
from harborlens.llm.jaccard_join import keep_one_of_each_group
from harborlens.llm.language_id import drop_unknown_languages
from harborlens.llm.packing import pack
from harborlens.llm.storage import documents, stored
from harborlens.llm.tokenizer_files import tokenizer_file


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus's own labels teach."""
    return drop_unknown_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return keep_last_of_equal_texts(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in windows of 2048."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("distinct contents", distinct_contents),
    ("packed windows", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
