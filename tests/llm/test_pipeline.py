"""The whole corpus pipeline over small made-up tables."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_pipeline_keeps_clean_texts_once_cleaned(spark, scratch):
    rng = random.Random(1)
    prose = lambda extra: " ".join(rng.choice(["river", "stone", "cloud", "paper", "green", *extra]) + rng.choice("aeiou") for _ in range(40))
    clean, toxic = [prose([]) for _ in range(30)], [prose(["dreadfulinsult"] * 5) for _ in range(30)]
    texts = [*clean, *toxic, clean[0], clean[1] + " more", None, ""]
    documents = [(k, text, "en", f"s{k % 2}", len(text or "")) for k, text in enumerate(texts)]
    found = _run(spark, scratch, documents, [(k, 1, int(k >= 30)) for k in range(60)])
    kept = {r.doc_id for r in found if r.tokens}
    assert kept and kept <= set(range(30)) | {61}
    assert all(r.exact for r in found)


def test_pipeline_over_empty_tables(spark, scratch):
    assert _run(spark, scratch, [], []) == []
