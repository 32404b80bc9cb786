"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: texts without a language go,
poor texts go, one document of each group of near duplicates stays, and the
rest is packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import jobs, language, quality, simhash
from chainloom.session import new_work_path


def _passing(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame], condition: Column) -> DataFrame:
    """The documents whose judgement meets the condition.

    Columns go by numbers meanwhile, so none is mistaken for a judgement.
    """
    numbered = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    judged = judge(numbered, f"c{docs.columns.index('text')}")
    return judged.filter(condition).select(*numbered.columns).toDF(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without letters.

    If no document has a language label there is nothing to learn from, and
    all texts with letters pass.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _passing(
        docs, lambda rows, text: language.predict_languages(rows, model, text), F.col("lang_pred") != language.UNDETERMINED
    )


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs)
    return _passing(docs, lambda rows, text: quality.score_quality(rows, model, text), F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
