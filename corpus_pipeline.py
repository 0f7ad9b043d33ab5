"""From raw documents to training sequences: classify, clean, deduplicate, pack.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` is what the stage before it kept, and
returns a DataFrame. All but the last return the columns of ``docs``, further ones unchanged whatever
their names. Rows without text or id fail no stage; each operator states how it treats them. An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.packing import pack_documents
from calorix.llm.quality_classifier import classify, train_classifier
from calorix.llm.quality_rules import judge_documents
from calorix.llm.repeats import remove_repeats
from calorix.llm.simhash import drop_near_duplicates
from calorix.llm.stages import discard, stored_at
from calorix.llm.tokens import word_tokenizer_path


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all further columns in one, so that none is taken for a column that an operator adds."""
    others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
    return docs.select(*DOCUMENT_COLUMNS, F.struct(*others).alias("others")) if others else docs


def put_back(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that went through :func:`set_aside`."""
    return kept.select(*(c if c in DOCUMENT_COLUMNS else F.col("others")[c].alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, takes for bad."""
    model = train_classifier(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return put_back(classify(set_aside(docs), model, "source", "lang").where("kept"), docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that aren't text, and documents with too little text or too much repetition."""
    kept = judge_documents(set_aside(docs)).where("kept")
    return put_back(kept.withColumns({"text": F.col("clean_text"), "n_chars": text_length("clean_text")}), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return put_back(drop_near_duplicates(set_aside(docs)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has."""
    return put_back(remove_repeats(set_aside(docs)).withColumn("n_chars", text_length("text")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 4096 tokens, related ones side by side."""
    return pack_documents(docs, word_tokenizer_path())


def text_length(column: str) -> Column:
    return F.char_length(column).cast("long")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of the packed sequences made from ``documents`` in ``tables_dir``."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES[:-1]:
        before = folder
        docs, folder = stored_at(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        if before:
            discard(spark, before)
    return STAGES[-1][1](spark, docs, tables_dir)
