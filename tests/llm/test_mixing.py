import pytest

from daily_events.llm import mixing
from tests.llm.rows import CLASHING, ODD_TEXTS, documents, prose


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing out the excess again and again."""
    weight = {s: weights[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        below = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in below)
        for s in below:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in sizes)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


def sources_and_texts():
    sources = [None, "b", "a", "hot", "hot", "hot", "hot", "é", "Z", "tiny"] * 12
    return sources, [None if i % 31 == 5 else prose(i, 1 + i % 40) for i in range(len(sources))]


@pytest.mark.parametrize("range_rows", [20_000, 7])
def test_targets_and_taken_words(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    sources, texts = sources_and_texts()
    rows = mixing.mixed_sizes(documents(spark, texts, sources, extra=CLASHING)).collect()
    size = {i: len((t or "").split()) for i, t in enumerate(texts)}
    per_source = {s: sum(size[i] for i, x in enumerate(sources) if x == s) for s in set(sources)}
    target = shared_out(per_source)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    taken = dict.fromkeys(per_source, 0)
    for r in rows:
        s = sources[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], per_source[s])
        assert r.target == pytest.approx(target[s])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 for s in taken)


def test_the_mix_holds_the_taken_words_and_reruns_agree(spark):
    sources, texts = sources_and_texts()
    docs = documents(spark, texts, sources, extra=CLASHING)
    taken = {r.doc_id: r.taken for r in mixing.mixed_sizes(docs).collect()}
    mixed = mixing.mixed_documents(docs.repartition(3))
    assert mixed.schema.names == docs.columns
    held = {}
    for r in mixed.collect():
        held[r.doc_id] = held.get(r.doc_id, 0) + len(r.text.split())
        assert r.n_chars == len(r.text)
    assert held == {i: n for i, n in taken.items() if n}


def test_null_and_repeated_ids_are_not_multiplied(spark):
    texts = [prose(i, 20) for i in range(12)]
    mixed = mixing.mixed_documents(documents(spark, texts, ids=[None] * 6 + [1] * 6))
    assert sorted(r.text for r in mixed.collect()) == sorted(texts)


def test_odd_texts_and_empty_table(spark):
    assert mixing.mixed_sizes(documents(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert mixing.mixed_sizes(documents(spark, [None, ""])).agg({"taken": "sum"}).first()[0] == 0
    assert mixing.mixed_sizes(documents(spark, [])).count() == 0
    assert mixing.mixed_documents(documents(spark, [])).count() == 0
