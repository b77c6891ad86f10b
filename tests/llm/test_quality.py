import numpy as np

from daily_events.llm import quality
from daily_events.llm.work import remainder
from tests.llm.rows import CLASHING, ODD_TEXTS, documents, prose


def test_held_out_documents_are_told_apart(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = quality.document_quality(spark, tables).filter("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in held_out]
    good = [r.score for r in held_out if r.quality == 1]
    bad = [r.score for r in held_out if r.quality == 0]
    assert len(bad) > 5 and np.mean(right) > 0.95
    assert np.mean([[g > b for b in bad] for g in good]) > 0.97


def test_labels_of_held_out_rows_are_not_learned(spark):
    texts = [prose(i, 30) if i % 2 else "| ".join(prose(i, 30).split()) for i in range(120)]
    docs = documents(spark, texts, extra=CLASHING)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    turned = labels.withColumn("quality", (labels.quality + (remainder("doc_id", 3) == 1).cast("int")) % 2)
    scores = lambda known: {r.doc_id: r.score for r in quality.quality_scores(docs, known).collect()}
    assert scores(labels) == scores(turned)
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1, 120, 2))


def test_pairs_of_measures_are_learned():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality.fitted(rows[:3000], labels[:3000])
    assert np.mean((model.scores(rows[3000:]) > 0.5) == labels[3000:]) > 0.9


def test_odd_texts_no_labels_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.quality_scores(documents(spark, ODD_TEXTS), none).collect()
    assert len(rows) == len(ODD_TEXTS) and {r.score for r in rows} == {0.5}
    assert quality.quality_scores(documents(spark, []), none).count() == 0
