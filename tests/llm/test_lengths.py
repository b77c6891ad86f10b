import base64
import os

import duckdb
import pytest
import tiktoken

from daily_events.llm import lengths
from tests.llm.rows import CLASHING, ODD_TEXTS, documents, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], lengths.RANKS_FILE)


@pytest.fixture(scope="module")
def encoding():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=lengths.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_limit_matches_a_plain_count(spark, encoding):
    texts = [prose(i, i % 25) for i in range(150)] + ODD_TEXTS
    sources = [None if i % 5 == 0 else f"s{i % 3}" for i in range(len(texts))]
    sizes = [len(encoding.encode_ordinary(t or "")) for t in texts]
    histogram = lengths.length_histogram(documents(spark, texts, sources, extra=CLASHING), RANKS)
    rows = histogram.collect()
    for r in rows:
        of = [n for n, s in zip(sizes, sources, strict=True) if r.all_sources or s == r.source]
        limit = r.context_limit
        assert r.documents == of.count(limit)
        assert (r.documents_within, r.documents_longer) == (sum(n <= limit for n in of), sum(n > limit for n in of))
        assert (r.tokens, r.tokens_truncated) == (sum(of), sum(min(n, limit) for n in of))
        assert r.share_within == pytest.approx(r.documents_within / len(of))
    assert sum(r.documents for r in rows if r.all_sources) == len(texts)
    assert sum(r.documents for r in rows if not r.all_sources) == len(texts)
    cut = {(r.all_sources, r.source): r.tokens_truncated for r in lengths.truncated_total(histogram, 10).collect()}
    assert cut[True, None] == sum(min(n, 10) for n in sizes)
    half = {(r.all_sources, r.source): r.length for r in lengths.length_quantile(histogram, 0.5).collect()}
    assert half[True, None] == sorted(sizes)[(len(sizes) - 1) // 2]


def test_empty_table(spark):
    assert lengths.length_histogram(documents(spark, []), RANKS).count() == 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_lengths_by_source_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir}/documents.parquet')")
    want = con.execute(lengths.DOCUMENT_LENGTHS_BY_SOURCE_SQL).fetchall()
    got = [tuple(r) for r in lengths.document_lengths_by_source(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and got


def test_lengths_by_source_of_odd_texts(spark):
    texts, sources = [None, "", "a\u00a0b\x0bc", " a\tb\r\nc ", "x " * 300], ["s", "s", "s", None, None]
    rows = lengths.lengths_by_source(documents(spark, texts, sources, extra=CLASHING), [200, 2, 200]).collect()
    assert {tuple(r) for r in rows} == {
        (None, 2, 2, 303, 3, 300, 300, 4), (None, 200, 2, 303, 3, 300, 300, 203), ("s", 2, 3, 1, 0, 1, 1, 1), ("s", 200, 3, 1, 0, 1, 1, 1)
    }
    assert lengths.lengths_by_source(documents(spark, [])).count() == 0
