from pyspark.sql import functions as F

import corpus_pipeline
from chainloom.llm import language, quality

from .conftest import ODD_TEXTS


def test_stages_keep_columns_and_good_texts(spark, make_docs, sample_docs, scratch_dir):
    docs = sample_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    assert 0.7 * sample_docs.count() < docs.count() < sample_docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_and_empty_tables(spark, make_docs):
    for texts in ([], ODD_TEXTS):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, make_docs(texts, lang=None), "").count() >= bool(texts)


def test_stages_keep_the_values_of_columns_named_like_judgements(spark, sample_docs, scratch_dir):
    names = ["lang_pred", "score", "quality_score", "kept", "c1"]
    docs = sample_docs.limit(300).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    docs.write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.schema == docs.schema and kept.count() > 100
        assert kept.exceptAll(docs).count() == 0


def test_models_learn_from_no_more_rows_than_the_limit(spark, monkeypatch):
    seen = []
    fit_separator, fit_svm = language.Separator.fit, quality.fit_svm
    monkeypatch.setattr(language.Separator, "fit", lambda rows, classes: seen.append(len(rows)) or fit_separator(rows, classes))
    monkeypatch.setattr(quality, "fit_svm", lambda rows, good: seen.append(len(rows)) or fit_svm(rows, good))
    rows = [(1, f"word {k} and others", "en") for k in range(3_000)] + [(k, f"other words {k}", "en") for k in range(2, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    language.fit_languages(docs, sample_per_language=5)
    quality.fit_quality(docs, sample_per_pattern=5)
    assert seen and max(seen) <= 5
