"""The stages of the corpus pipeline keep every document that they have no reason to drop."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


def test_documents_with_null_or_repeated_ids_are_kept(spark, tmp_path):
    """Invented texts and labels; "blargh zonk" stands for an insult."""
    rows = [(i, f"plain{i} words{i} about{i} thing{i} number{i} " * 3, "en", "s") for i in range(200)]
    rows += [(1000 + i, f"blargh zonk you{i} " * 5, "en", "s") for i in range(200)]
    lost = [(None, f"nobody{i} gave{i} this{i} text{i} an{i} id{i}", "en", "s") for i in range(5)]
    lost += [(7000, f"several{i} texts{i} share{i} this{i} one{i} id{i}", "en", "s") for i in range(5)]
    rows += [*lost, (None, "blargh zonk you " * 5, "en", "s")]
    spark.createDataFrame([(r[0], int(r[0] >= 1000)) for r in rows[:400]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, DOCS)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    texts = [r["text"] for r in docs.collect()]
    assert {r[1] for r in lost} <= set(texts) and not any("blargh" in t for t in texts)
    assert sorted(docs.columns) == ["doc_id", "lang", "source", "text"]


def test_only_wanted_languages_stay(spark):
    """Invented words of two languages."""
    words = {"en": "the house and that river was with this many", "de": "das haus und der fluss war nicht mit diesem viele"}
    rows = [(i, " ".join(words[lang].split()[j] for j in (i % 7, i % 5, i % 3, i % 8, i % 2)) + f" {words[lang]}", lang, "s", i)
            for i in range(60) for lang in words]
    rows += [(900, "42 !", "en", "s", 0), (901, None, "de", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS + ", given_id int")
    kept = corpus_pipeline.keep_languages(spark, docs, "", ["de"]).collect()
    assert len(kept) == 60 and {r["lang"] for r in kept} == {"de"} and kept[0]["given_id"] is not None


def test_documents_are_kept_where_no_language_is_known(spark):
    rows = [(1, "some words", None, "s"), (2, "日本", None, "s"), (3, "42 !", None, "s"), (4, None, None, "s")]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
