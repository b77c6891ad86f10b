import pytest

from daily_events.llm import near
from daily_events.llm.components import component_roots
from daily_events.llm.shingles import shingle_set
from tests.llm.rows import CLASHING, ODD_TEXTS, documents, edited, prose


def brute_force(texts, percent):
    """Smallest id reachable over links, from all pairs of word-tuple sets."""
    sets = []
    for text in texts:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


def families():
    """Originals with exact, light and heavier copies; links form chains."""
    texts = []
    for f in range(12):
        original = prose(f, 60 + 15 * f)
        texts += [original, original.upper(), original.replace(" ", "\n")]
        copy = original
        for k in range(14):
            copy = edited(original if k % 3 else copy, 100 * f + k, 0.005 * (1 + k % 5))
            texts.append(copy)
    return texts + [prose(900 + i, i) for i in range(40)] + ODD_TEXTS


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs(spark, percent):
    texts = families()
    got = near.near_groups(documents(spark, texts, extra=CLASHING).repartition(4), percent).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == brute_force(texts, percent)


def test_one_document_of_each_group_stays(spark):
    texts = families()
    docs = documents(spark, texts, extra=CLASHING)
    left = near.without_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, v in brute_force(texts, 80).items() if v[2]}


def test_null_and_repeated_ids_lose_no_text_and_keep_no_copy(spark):
    a, b, c = (prose(i, 60) for i in range(3))
    rows = [(7, a), (7, b), (5, a + " end"), (None, c), (None, c + " end"), (None, b + " end")]
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows])
    left = {(r.doc_id, r.text.removesuffix(" end")) for r in near.without_near_copies(docs).collect()}
    assert left == {(5, a), (7, b), (None, c)}
    assert near.without_near_copies(docs).count() == 3


def test_empty_table(spark):
    assert near.near_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(200, 300)] + [(7, 7), (9, 8), (8, 9)]
    got = dict(component_roots(spark.createDataFrame(edges, "p long, q long")).collect())
    assert got == {**dict.fromkeys(range(101, 161), 100), **dict.fromkeys(range(200, 300), 5), 9: 8}


def test_shingles_of_short_texts():
    assert [len(shingle_set(t)) for t in (None, " \n", "a", "a b c d", "a b c d e f", "a a a a a a a")] == [0, 0, 1, 1, 2, 1]
