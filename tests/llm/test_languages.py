import random
from zlib import crc32

from pyspark.sql import functions as F

from daily_events.llm import languages
from tests.llm.rows import CLASHING, ODD_TEXTS, documents

#: Syllables of three made-up languages, one of them in another script.
TONGUES = {"xa": "ba do ki lu me".split(), "xb": "sch ver ung lich ein".split(), "xc": "да не ко ри".split()}


def made_up(spark, count=240):
    rng = random.Random(1)
    rows = []
    for i in range(count):
        lang = ["xa", "xb", "xc"][i % 3]
        words = ["".join(rng.choices(TONGUES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))]
        rows.append((i, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_letter_runs_match_a_plain_count(monkeypatch):
    # So many places that no two runs share one.
    monkeypatch.setattr(languages, "FEATURES", 1 << 22)
    for text in ("Ab, ab!", "x", "¡Año 12 año!", "a\U0001f600b", "abc"):
        spaced = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
        spaced += " " * (not text[-1].isalpha())
        plain = [spaced[i : i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1)]
        want = sorted(plain.count(g) for g in set(plain))
        counts = languages.letter_runs(text)
        assert sorted(counts[counts > 0]) == want, text
    assert languages.letter_runs(None) is languages.letter_runs("12 ?!") is None


def test_long_texts_are_counted_whole(monkeypatch):
    whole = languages.letter_runs("ab " * 1000 + "zz")
    monkeypatch.setattr(languages, "STRETCH", 300)
    parts = languages.letter_runs("ab " * 1000 + "zz")
    assert abs(int(whole.sum()) - int(parts.sum())) < 60


def test_made_up_languages_are_told_apart(spark):
    docs = made_up(spark)
    got = {r.doc_id: r for r in languages.predicted_languages(docs).collect()}
    assert all(got[r.doc_id].lang_pred == r.lang for r in docs.collect())
    assert all(r.held_out == (crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in got.items())
    assert sum(r.rejected for r in got.values()) < 24


def test_labels_of_held_out_rows_change_nothing(spark):
    docs = made_up(spark, 90)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    changed = docs.withColumn("lang", F.when(held_out, "other").otherwise(F.col("lang")))
    assert sorted(languages.predicted_languages(docs).collect()) == sorted(languages.predicted_languages(changed).collect())


def test_foreign_texts_are_rejected(spark):
    model = languages.learned(made_up(spark))
    foreign = documents(spark, ["ψυχή και σώμα", "qqq www fff jjj"])
    assert [r.rejected for r in languages.identified(foreign, model).collect()] == [True, True]


def test_odd_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS, extra=CLASHING)
    got = {r.doc_id: r.lang_pred for r in languages.predicted_languages(docs).collect()}
    assert got == {i: "en" if any(c.isalpha() for c in t or "") else "und" for i, t in enumerate(ODD_TEXTS)}
    assert languages.predicted_languages(docs.limit(0)).count() == 0
    unnamed = languages.predicted_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score, r.rejected) for r in unnamed.collect()} == {("und", 0.0, True)}


def test_held_out_documents_get_their_language(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = languages.document_languages(spark, tables).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")))
    assert right.first()[0] > 0.98
