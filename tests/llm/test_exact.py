import re
from hashlib import sha256

from daily_events.llm import exact
from tests.llm.rows import CLASHING, ODD_TEXTS, documents
from tests.sql_compare import assert_same_rows, duck


def plain(texts):
    keys = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    return {
        i: (keys.index(k), keys.count(k), keys.index(k) == i, sha256(k.encode()).hexdigest()) for i, k in enumerate(keys)
    }


def test_groups_of_odd_texts_match_a_plain_grouping(spark):
    docs = documents(spark, ODD_TEXTS, extra=CLASHING).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in exact.exact_groups(docs).collect()}
    assert got == plain(ODD_TEXTS)


def test_many_runs_merge_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(exact, "FAN_IN", 2)
    texts = [f"text {i % 7}" if i % 3 else "the same" for i in range(200)]
    got = {r[0]: tuple(r)[1:] for r in exact.exact_groups(documents(spark, texts).repartition(9)).collect()}
    assert got == plain(texts)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ODD_TEXTS, extra=CLASHING)
    left = exact.without_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, v in plain(ODD_TEXTS).items() if v[2]}


def test_null_and_repeated_ids_lose_no_text_and_keep_no_copy(spark):
    rows = [(None, "a"), (None, "b"), (None, "c"), (1, "a"), (2, "d"), (2, "e"), (2, "e"), (3, "d"), (None, "f"), (None, "f")]
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows]).repartition(3)
    left = [(r.doc_id, r.text) for r in exact.without_copies(docs).collect()]
    assert sorted(left, key=lambda r: r[1]) == [(1, "a"), (None, "b"), (None, "c"), (2, "d"), (2, "e"), (None, "f")]


def test_empty_table(spark):
    assert exact.exact_groups(documents(spark, [])).count() == 0


def test_documents_match_sql(spark, tables):
    con = duck(tables)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    assert_same_rows(exact.document_copies(spark, tables), con, exact.DOCUMENT_COPIES_SQL)
