"""Score texts by a language model that mixes context statistics bit by bit.

A text is a sequence of words and an end.  Each is coded as the six bits of its class,
then as the bits of its letters.  A class holds words of one frequency range that are most
common in one group of languages.  Several tables, addressed by the classes before a
word, predict each class bit, and a mixer combines them.  A second mixer predicts the
letters of known words, wherever words of the class part, from the uses of those that
begin alike and from the letters before.  Words that the training texts lack form a class
of their own: a third mixer predicts all their bits from the letters before.  A new word that a text repeats is spelled once; each
later use is drawn from the text's earlier new words.  To learn where new words stand, a training text counts
as if its own occurrence of each word were missing.

Word counts, context tables and the mixers' weights come from all training texts: every
task learns weights from its own share, and their averages count.  Texts are scored in chunks
of neighbouring ids, each with the part of the vocabulary that its own words need, so no
task holds the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daily_events.llm.bitmix import BitMixer, counted
from daily_events.llm.forks import Forks, forks
from daily_events.llm.work import arrow_schema, read_table, remainder, settled

#: Neighbouring ids scored together.
CHUNK_IDS = 4096
#: Groups of languages: the most frequent ones, and one for all others.
GROUPS = 4
RANGES = 8
END, NEW = GROUPS * RANGES, GROUPS * RANGES + 1
CLASS_BITS = 6
#: Slots of each context table.
CLASS_SLOTS, LETTER_SLOTS = 1 << 18, 1 << 18

#: Bytes of a word that name its family, the words of a class that begin alike.
BEGINNING = 3
#: Families handled at once.
FAMILIES = 20
#: Mixing weights of forks, by the binary logarithm of the uses behind them.
FORK_GATES = 32

#: Weight of a word not yet used in its text, against 1 for each earlier new word there.
FRESH = 1000.0
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def class_bits(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context slots, gates and values of the class bits of texts laid end to end.

    ``starts`` marks the first token of each text, before which nothing is known.
    """
    def earlier(values: np.ndarray, back: int) -> np.ndarray:
        """The value ``back`` tokens before, or that of END where the text hadn't begun."""
        moved = np.concatenate([np.full(back, END), values])[: len(values)]
        for k in range(back):
            moved[(starts + k)[starts + k < len(values)]] = END
        return moved

    one, two = earlier(classes, 1), earlier(classes, 2)
    memory = np.zeros(len(classes), np.int64)
    for back in range(1, 6):
        memory = memory * (GROUPS + 1) + np.minimum(earlier(classes, back) // RANGES, GROUPS)
    nodes, bits = [], []
    for k in range(CLASS_BITS):
        nodes.append((1 << k) | (classes >> (CLASS_BITS - k)))
        bits.append((classes >> (CLASS_BITS - 1 - k)) & 1)
    node, bit = np.concatenate(nodes), np.concatenate(bits)
    wide = lambda context: np.tile(context << CLASS_BITS, CLASS_BITS) + node
    slots = np.stack([wide(one), wide(one << CLASS_BITS | two), wide(memory)])
    return slots % CLASS_SLOTS, np.repeat(np.arange(CLASS_BITS), len(classes)), bit


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of words end to end, and the size of each word."""
    return np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)


def _letter_contexts(text: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What the one to five bytes before those ``at`` are; these stand at ``place`` in their words."""
    context, contexts = np.zeros(len(at), np.int64), []
    for back in range(1, 6):
        before = np.where(place >= back, text[np.maximum(at - back, 0)], 32)
        context = (context * 0x2F0B4C47 + before + 1) & 0xFFFFFFFF
        contexts.append(context)
    return np.stack(contexts)


def _letter_slots(contexts: np.ndarray, letter: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    """Slots that predict a bit of each letter from its contexts and the bits before."""
    node = (1 << bit) | (letter >> (8 - bit))
    return ((contexts * 0x9E3779B1 + node * 0x85EBCA6B) & 0xFFFFFFFF) >> 14


def letter_bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Context slots, gates and values of the bits that spell words, and each bit's word."""
    text, sizes = _joined([w + b" " for w in words])
    at = np.arange(len(text))
    place = at - np.repeat(sizes.cumsum() - sizes, sizes)
    contexts, letters = _letter_contexts(text, at, place), text.astype(np.int64)
    slots = np.concatenate([_letter_slots(contexts, letters, k) for k in range(8)], axis=1)
    gates = np.concatenate([np.minimum(place, 3) * 8 + k for k in range(8)])
    bits = np.concatenate([(letters >> (7 - k)) & 1 for k in range(8)])
    return slots, gates, bits, np.tile(np.repeat(np.arange(len(words)), sizes), 8)


def word_forks(families: list[bytes], spellings: list[bytes], shared: int) -> tuple[Forks, np.ndarray]:
    """Forks between sorted words after ``shared`` equal bytes, and their context slots.

    A family starts with the class, as one byte; spellings end with a blank.
    """
    found = forks([f[:1] + s for f, s in zip(families, spellings, strict=True)], 8 * shared)
    text, sizes = _joined(spellings)
    place = found.depth // 8 - 1
    at = (sizes.cumsum() - sizes)[found.before] + place
    return found, _letter_slots(_letter_contexts(text, at, place), text[at].astype(np.int64), found.depth % 8)


def _fork_inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gates of forks and the log odds of a 1, by the uses of the words on both sides."""
    gate = np.log2(np.maximum(zeros + ones, 1)).astype(np.int64)
    return np.minimum(gate, FORK_GATES - 1), np.log(np.maximum(ones, 0.5) / np.maximum(zeros, 0.5))


def fork_lessons(found: Forks, slots: np.ndarray, count: np.ndarray) -> tuple:
    """What a mixer learns from forks: both bits of each, as often as words go on with them.

    Each use is predicted from all others.  Words used once don't count, as they would be
    new without their only use.
    """
    zeros, ones = found.sums(count)
    times = np.stack(found.sums(np.where(count > 1, count, 0)), axis=1).ravel().astype(np.float64)
    without = np.stack([zeros - 1, zeros], axis=1).ravel(), np.stack([ones, ones - 1], axis=1).ravel()
    gate, odds = _fork_inputs(*without)
    return np.repeat(slots, 2, axis=1), gate, np.tile([0, 1], len(zeros)), [odds], times


def fork_costs(mixer: BitMixer, found: Forks, slots: np.ndarray, count: np.ndarray) -> np.ndarray:
    """log10 of the probability that the bits at its forks give to each word."""
    gate, odds = _fork_inputs(*found.sums(count))
    zero, one = (mixer.cost(slots, gate, np.full(len(gate), bit), [odds]) for bit in (0, 1))
    return found.along(zero, one, len(count))


def repeated_cost(word: np.ndarray, owner: np.ndarray, spelled: np.ndarray, texts: int) -> np.ndarray:
    """log10 of the probability of each text's new words, in any order.

    ``word`` and ``owner`` give the word and the text of each use, ``spelled`` the cost of
    each word's letters.  After k uses, a word used c times so far has the chance
    c / (k + FRESH), and one that has to be spelled has FRESH / (k + FRESH).
    """
    pair, uses = np.unique(owner * len(spelled) + word, return_counts=True)
    cost = np.full(len(pair), math.log(FRESH))
    cost[uses > 1] += _log_gamma(uses[uses > 1])
    first = np.bincount(pair // max(1, len(spelled)), cost / math.log(10) + spelled[pair % max(1, len(spelled))], texts)
    return first - (_log_gamma(np.bincount(owner, minlength=texts) + FRESH) - math.lgamma(FRESH)) / math.log(10)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of a batch of texts end to end, and the text each belongs to."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = parts.flatten().cast(pa.binary())
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
    # White space at either end of a text leaves an empty part there.
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(pa.array(filled)), owner[filled]


def _chunk() -> Column:
    """The chunk of a text; texts without an id are spread over chunks of their own."""
    nameless = -1 - F.pmod(F.xxhash64("text"), F.lit(CHUNK_IDS))
    return F.coalesce(F.floor(F.col("doc_id") / CHUNK_IDS), nameless).alias("chunk")


def _chunk_words(docs: DataFrame, groups: dict[str | None, int]) -> DataFrame:
    """The distinct words of each chunk with their training counts by language group."""
    schema = "chunk long, word binary, " + ", ".join(f"n{g} long" for g in range(GROUPS))
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column("chunk").unique():
                rows = batch.filter(pc.equal(batch.column("chunk"), chunk))
                words, owner = _split(rows.column("text"))
                found = words.dictionary_encode()
                labels = zip(rows.column("training").to_pylist(), rows.column("lang").to_pylist(), strict=True)
                group = np.array([groups.get(lang, GROUPS - 1) if training else GROUPS for training, lang in labels], np.int64)
                size = len(found.dictionary)
                counts = np.bincount(group[owner] * size + found.indices.to_numpy(), minlength=(GROUPS + 1) * size)
                columns = [pa.array(c) for c in counts.reshape(GROUPS + 1, size)[:GROUPS]]
                yield pa.RecordBatch.from_arrays([pa.repeat(chunk, size), found.dictionary, *columns], schema=arrow)

    return docs.select(_chunk(), "training", "lang", "text").mapInArrow(run, schema)


def _summed_tables(df: DataFrame, tables: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int], rows: int) -> np.ndarray:
    """Context counts of ``df``, taken from ``rows`` rows at once and added up.

    Their size is fixed by ``shape``, whatever the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*shape, 2), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                total += tables(batch.slice(start, rows))
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": slot, "n": total.ravel()[slot]})

    found = df.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape[0] * shape[1] * 2, np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total.reshape(*shape, 2)


def _trained(df: DataFrame, mixer: BitMixer, bits: Callable[[pa.RecordBatch], tuple], rows: int) -> BitMixer:
    """``mixer`` after learning from all of ``df``, ``rows`` rows at once.

    Each task learns online from its own rows.  Weights are then averaged by the number of
    bits behind them; what no bit has touched keeps its first value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = deepcopy(mixer)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                own.learn(*bits(batch.slice(start, rows)))
        values, behind = own.state()
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "total": values * behind, "behind": behind})

    summed = df.mapInArrow(run, "place long, total double, behind double").groupBy("place")
    found = summed.agg(F.sum("total").alias("total"), F.sum("behind").alias("behind")).filter("behind > 0").toArrow()
    values = mixer.state()[0]
    # Rounded, as the order of sums may change their last digits.
    values[found["place"].to_numpy()] = (found["total"].to_numpy() / found["behind"].to_numpy()).round(9)
    return mixer.settled_on(values)


def _families(words: DataFrame) -> DataFrame:
    """Families of ``words`` (word, count, class), each with its sorted spellings and their counts."""
    spelling = F.concat("word", F.lit(b" "))
    family = F.concat(F.char("class").cast("binary"), F.substring(spelling, 1, BEGINNING)).alias("family")
    return words.groupBy(family).agg(F.sort_array(F.collect_list(F.struct(spelling.alias("spelling"), "count"))).alias("words"))


def _known_words(families: DataFrame, letters: np.ndarray) -> DataFrame:
    """All words with count, class and ``cost``: log10 of their probability within the class.

    ``letters`` has the context counts of letters.  Each task finds the forks within its
    families.  Those between families follow from a table of the families' uses, whose size
    the number of different beginnings bounds.
    """

    def within(batch: pa.RecordBatch) -> tuple[Forks, np.ndarray, np.ndarray]:
        spellings, count = batch.column("words").flatten().flatten()
        sizes = pc.list_value_length(batch.column("words")).to_pylist()
        family = [f for f, size in zip(batch.column("family").to_pylist(), sizes, strict=True) for _ in range(size)]
        return *word_forks(family, spellings.to_pylist(), 1 + BEGINNING), count.to_numpy()

    mixer = _trained(families, BitMixer(letters, FORK_GATES, given=1), lambda batch: fork_lessons(*within(batch)), rows=FAMILIES)
    uses = families.select("family", F.expr("aggregate(words.count, 0L, (a, b) -> a + b)").alias("count")).toArrow().sort_by("family")
    names = uses["family"].combine_chunks()
    beginnings = names.to_pylist()
    between = fork_costs(mixer, *word_forks(beginnings, [b[1:] for b in beginnings], 1), uses["count"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, FAMILIES):
                batch = whole.slice(start, FAMILIES)
                spellings, count = batch.column("words").flatten().flatten()
                sizes = pc.list_value_length(batch.column("words")).to_numpy()
                kind = np.array([f[0] for f in batch.column("family").to_pylist()], np.int32)
                shared = between[pc.index_in(batch.column("family"), value_set=names).to_numpy()]
                cost = fork_costs(mixer, *within(batch)) + np.repeat(shared, sizes)
                # Steps of about a thousandth of a digit take little room in shuffles.
                cost = pa.array((cost * 1024).round() / 1024, pa.float32())
                columns = [pc.binary_slice(spellings, 0, -1), count, pa.array(np.repeat(kind, sizes)), cost]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "count", "class", "cost"])

    return families.mapInArrow(run, "word binary, count long, class int, cost float")


def _laid_out(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of a batch of texts end to end, and where each text starts."""
    texts = column.to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8).astype(np.int64), sizes.cumsum() - sizes


def likelihoods(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, lang) after learning from its ``training`` rows.

    Returns doc_id, n_tokens (words and the end), n_known (of them in training texts),
    train_tokens, base_score (log10 probability by smoothed word counts alone), score
    (by the mixed model, new words spelled out) and bits_per_byte.  Null texts count as
    empty: they have an end only.  Languages may be null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), training.alias("training"))
    common = texts.filter("training").groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(GROUPS - 1).collect()
    groups = {r.lang: k for k, r in enumerate(common)}
    needed = settled(spark, _chunk_words(texts, groups), "words")

    by_group = [F.sum(f"n{g}") for g in range(GROUPS)]
    # Words that a chunk has in held-out texts only add nothing.
    used = needed.filter(" + ".join(f"n{g}" for g in range(GROUPS)) + " > 0")
    summed = used.groupBy("word").agg(*(s.alias(f"n{g}") for g, s in enumerate(by_group)))
    count = sum((F.col(f"n{g}") for g in range(1, GROUPS)), F.col("n0"))
    most = F.greatest(*(F.col(f"n{g}") for g in range(GROUPS)))
    group = F.coalesce(*(F.when(F.col(f"n{g}") == most, g) for g in range(GROUPS)))
    rare = F.least(F.floor(F.log2("count") / 3), F.lit(RANGES - 1))
    classed = summed.withColumn("count", count).select("word", "count", (group * RANGES + rare).cast("int").alias("class"))
    families = settled(spark, _families(classed), "families")
    vocabulary = families.select(F.inline("words"))
    total = vocabulary.agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).first()
    ends = texts.filter("training").count()
    n = (total.tokens or 0) + ends
    distinct = total.words + (ends > 0)

    def spelled_bits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return letter_bits(batch.column(0).to_pylist())[:3]

    def letter_counts(batch: pa.RecordBatch) -> np.ndarray:
        slots, _, bits = spelled_bits(batch)
        return counted(slots, bits, LETTER_SLOTS)

    spellings = vocabulary.select(F.expr("substring(spelling, 1, length(spelling) - 1)"))
    letters = _summed_tables(spellings, letter_counts, (5, LETTER_SLOTS), rows=5000)
    speller = _trained(spellings, BitMixer(letters, 32), spelled_bits, rows=500)
    known = _known_words(families, letters)

    base = lambda c: np.log10((c + 0.5) / (n + 0.5 * (distinct + 1)))
    schema = "doc_id long, training boolean, n_tokens long, n_known long, n_bytes long, base_score double, inner double, classes binary, learned binary"
    arrow = arrow_schema(schema)

    def spelling_costs(words: pa.Array) -> np.ndarray:
        """log10 of the probability that the speller gives to each word."""
        parts = [np.zeros(0)]
        for start in range(0, len(words), 2000):
            part = words.slice(start, 2000).to_pylist()
            slots, gates, bits, owner = letter_bits(part)
            parts.append(np.bincount(owner, speller.cost(slots, gates, bits), len(part)))
        return np.concatenate(parts)

    def coded(rows: pa.Table, words: pa.Table) -> pa.Table:
        """Token classes of a chunk's texts, and what their words cost within the classes."""
        # A word stands here twice if the chunk's texts came in several batches.
        spellings = words["word"].combine_chunks()
        count = words["count"].to_numpy().astype(np.float64)
        kind = words["class"].to_numpy().astype(np.int64)
        # One more entry for the end, and one for new words, whose cost follows from their letters.
        base_cost = np.concatenate([base(count), [base(ends), base(0)]])
        inner_cost = np.concatenate([words["cost"].to_numpy(), [0.0, 0.0]])
        classes = np.concatenate([kind, [END, NEW]]).astype(np.uint8)
        without = np.log2(np.maximum(count - 1, 1)) // 3
        learned = np.where(count == 1, NEW, kind // RANGES * RANGES + np.minimum(without, RANGES - 1))
        learned = np.concatenate([learned, [END, NEW]]).astype(np.uint8)
        end, new = words.num_rows, words.num_rows + 1
        out = []
        rows = rows.sort_by("doc_id")
        for batch in rows.select(["doc_id", "training", "text"]).to_batches(max_chunksize=1024):
            tokens, owner = _split(batch.column("text"))
            found = pc.index_in(tokens, value_set=spellings).fill_null(new).to_numpy()
            sizes = np.bincount(owner, minlength=batch.num_rows)
            letters_in = np.bincount(owner, pc.binary_length(tokens).to_numpy(), batch.num_rows).astype(np.int64)
            unseen = found == new
            fresh = tokens.filter(pa.array(unseen)).dictionary_encode()
            spelled = repeated_cost(fresh.indices.to_numpy(), owner[unseen], spelling_costs(fresh.dictionary), batch.num_rows)
            # Every text's words, then its end.
            bounds = np.concatenate([[0], (sizes + 1).cumsum()])
            at = np.full(bounds[-1], end, np.int64)
            at[np.arange(len(found)) + owner] = found
            total = lambda values: np.add.reduceat(values, bounds[:-1])
            joined = lambda kinds: pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(kinds[at])]
            )
            in_training = batch.column("training")
            columns = [
                batch.column("doc_id"), in_training, pa.array(sizes + 1), pa.array(total((at < new).astype(np.int64)) - (ends == 0)),
                pa.array(letters_in + sizes + 1), pa.array(total(base_cost[at])), pa.array(total(inner_cost[at]) + spelled),
                joined(classes), pc.if_else(in_training, joined(learned), pa.scalar(None, pa.binary())),
            ]
            out.append(pa.RecordBatch.from_arrays(columns, schema=arrow))
        return pa.Table.from_batches(out, schema=arrow)

    looked_up = needed.select("chunk", "word").join(known, "word")
    chunks = texts.select(_chunk(), "doc_id", "training", "text").groupBy("chunk").cogroup(looked_up.groupBy("chunk"))
    encoded = settled(spark, chunks.applyInArrow(coded, schema), "encoded")

    def learned_bits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return class_bits(*_laid_out(batch.column(0)))

    def class_counts(batch: pa.RecordBatch) -> np.ndarray:
        slots, _, bits = learned_bits(batch)
        return counted(slots, bits, CLASS_SLOTS)

    lessons = encoded.filter("training").select("learned")
    contexts = _summed_tables(lessons, class_counts, (3, CLASS_SLOTS), rows=200)
    mixer = _trained(lessons, BitMixer(contexts, CLASS_BITS), learned_bits, rows=20)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 100):
                batch = whole.slice(start, 100)
                classes, starts = _laid_out(batch.column("classes"))
                cost = mixer.cost(*class_bits(classes, starts)).reshape(CLASS_BITS, -1).sum(axis=0)
                total = np.add.reduceat(cost, starts) + batch.column("inner").to_numpy()
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(total)], names=[*batch.schema.names[:5], "score"])

    ordered = encoded.select("doc_id", "n_tokens", "n_known", "n_bytes", "base_score", "inner", "classes")
    scores = ordered.mapInArrow(score, "doc_id long, n_tokens long, n_known long, n_bytes long, base_score double, score double")
    return scores.select(
        "doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by a model of four fifths of them; the others are held out."""
    held_out = remainder("doc_id", 5) == 1
    scores = likelihoods(read_table(spark, tables, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
