"""From raw documents to packed training sequences, in four stages.

Each stage takes the session, the documents that its predecessor kept and the folder of
tables. Its result is written as Parquet and read again for the next stage, so a run can
go on after any of them. All stages but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.language_id import learn_dictionaries, predict_language
from cutover.llm.packing import pack_documents
from cutover.llm.pieces import tokenizer_file
from cutover.llm.simhash import near_duplicates
from cutover.llm.text_divergence import learn_references, quality
from cutover.sources.scratch import stored
from cutover.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, judged against references from all documents.

    NULL, empty and other texts of fewer than 50 words go.
    """
    return docs.filter(quality(docs["text"], learn_references(docs))["kept"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; all of them if none is labelled with its language.

    NULL and empty texts, and those without a letter, have no language and go.
    """
    dictionaries = learn_dictionaries(docs)
    return docs.filter(predict_language(docs["text"], dictionaries)["accepted"]) if dictionaries else docs


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Texts that are NULL or without words form one group. Rows that share an id stay or go together, but of those
    that also share their text one stays. Rows without an id are only compared with each other, for equal texts.
    """
    groups = near_duplicates(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("_least"), F.count("*").alias("_rows"))
    # The list of documents grows with the corpus, so it is never shipped whole to every task.
    marked = docs.join(stored(groups, "groups").hint("merge"), docs["doc_id"].eqNullSafe(F.col("_id")))
    kept = marked.filter(F.col("_id").isNull() | (F.col("_id") == F.col("_least")))
    columns = [docs[name] for name in docs.columns]
    once, several = kept.filter("_rows = 1").select(*columns), kept.filter("_rows > 1").select(*columns)
    return once.unionByName(several.dropDuplicates(["doc_id", "text"]))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1,024, each document followed by id 0."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_prose),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
