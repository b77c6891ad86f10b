"""All stages of the corpus pipeline in turn, on made-up documents with missing and repeated ids."""

import corpus_pipeline
from daily_events.llm.work import numbered
from daily_events.session import settled
from tests.llm.rows import documents, prose

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def barred(seed):
    """Lists whose words are parted by bars, which the labels call bad."""
    return "| ".join(prose(seed, 60).split())


def tables(spark, tmp_path):
    """180 labelled documents, every third bad; copies and near copies that share or lack ids."""
    texts = [barred(i) if i % 3 == 0 else prose(i, 60) for i in range(180)]
    rows = [(i, t) for i, t in enumerate(texts)]
    fresh = [prose(1000 + i, 60) for i in range(6)]
    rows += [(None, fresh[0]), (None, fresh[1]), (None, barred(2000)), (None, fresh[0])]  # one text twice, no ids
    rows += [(500, fresh[2]), (500, barred(2001)), (500, fresh[3])]  # one id for three texts
    rows += [(501, fresh[4]), (501, fresh[4]), (502, fresh[5]), (503, fresh[5] + " end"), (504, None), (505, "")]
    ids, texts = zip(*rows, strict=True)
    documents(spark, texts, ids=ids).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(180)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path), {prose(i, 60) for i in range(180) if i % 3} | set(fresh)


def test_stages_keep_every_good_text_once(spark, tmp_path):
    folder, good = tables(spark, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = settled(spark, stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == COLUMNS
    left = [r.text for r in docs.collect() if r.text]
    assert len(left) == len(set(left)) and {t.removesuffix(" end") for t in left} == good
    mixed = settled(spark, corpus_pipeline.STAGES[3][1](spark, docs, folder), "mixed")
    assert mixed.columns == COLUMNS and {r.text for r in mixed.collect()} <= set(left)


def test_whole_run_encodes_the_mix(spark, tmp_path):
    folder, good = tables(spark, tmp_path)
    assert corpus_pipeline.run(spark, folder).count() >= len(good)


def test_row_numbers_stay_the_same_and_copy_no_files(spark, tmp_path):
    folder, _ = tables(spark, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = numbered(docs).selectExpr("row", "doc.text").collect()
    assert len({r.row for r in rows}) == len(rows) == docs.count()
    again = {r.row: r.text for r in numbered(docs).repartition(7).selectExpr("row", "doc.text").collect()}
    assert again == {r.row: r.text for r in rows}
    assert numbered(docs).inputFiles() == docs.inputFiles()
    joined = docs.unionByName(docs)
    assert numbered(joined).select("row").distinct().count() == 2 * len(rows)
