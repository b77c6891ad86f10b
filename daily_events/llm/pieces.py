"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

Encoding starts from single characters and joins neighbours into longer pieces.  An
agenda holds every adjacent pair that forms a piece, best score first and leftmost
first among equals; joining a pair puts its new neighbours on the agenda.  Characters
without a piece are written as their UTF-8 bytes.

No piece spans the start of a word, so a text is encoded stretch by stretch: the
spaces before a word and the word itself.  Each Python worker remembers the ids of
stretches it has met, over all its tasks, up to ``REMEMBERED`` of them.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from daily_events.llm.work import map_rows, read_table

SPACE = "▁"
REMEMBERED = 1_000_000
#: Characters of the longest stretch that is remembered, which bounds their memory.
SHORT = 40
MODEL_FILE = "piece_bpe_32k.model"


class Remembered(dict):
    """Ids by stretch, worked out when first asked for; long stretches each time."""

    def __init__(self, work_out: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        ids = self.work_out(stretch)
        if len(stretch) <= SHORT:
            self[stretch] = ids
        return ids


class MergeVocabulary:
    """Encoder and decoder for the vocabulary of a SentencePiece model file.

    It takes models of the merge type (BPE) with byte pieces, whose normaliser is the
    identity, which put a space before the text and keep repeated spaces.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [library.id_to_piece(i) for i in range(library.vocab_size())]
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        #: What each id stands for in a text; control pieces stand for nothing.
        self.surfaces = [b""] * len(names)
        for i, name in enumerate(names):
            if library.is_byte(i):
                value = int(name[3:-1], 16)
                self.byte_ids[value], self.surfaces[i] = i, bytes([value])
            elif library.is_unknown(i):
                self.surfaces[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                self.ids[name] = i
                self.surfaces[i] = name.replace(SPACE, " ").encode()
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("the vocabulary has pieces that span the start of a word")
        # Places on the agenda: 0 for the best score.
        places = {x: k for k, x in enumerate(sorted({library.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.place = {name: places[library.get_score(i)] for name, i in self.ids.items()}
        self.known = Remembered(self.stretch_ids)

    def merged(self, text: str) -> list[str]:
        """The pieces that the characters of ``text`` are joined into."""
        parts, size, place = list(text), len(text), self.place.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # An agenda entry is place * size + position of the pair's left part.
        agenda = [p * size + k for k in range(size - 1) if (p := place(parts[k] + parts[k + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            wanted, left = divmod(heapq.heappop(agenda), size)
            right = after[left]
            # An entry is stale when either side has been joined to something else.
            if right == size or not parts[left] or place(pair := parts[left] + parts[right]) != wanted:
                continue
            parts[left], parts[right] = pair, ""
            follower = after[left] = after[right]
            if follower < size:
                before[follower] = left
                if (p := place(pair + parts[follower])) is not None:
                    heapq.heappush(agenda, p * size + left)
            if (leader := before[left]) >= 0 and (p := place(parts[leader] + pair)) is not None:
                heapq.heappush(agenda, p * size + leader)
        return [p for p in parts if p]

    def stretch_ids(self, stretch: str) -> tuple[int, ...]:
        """The ids of a word with any spaces before it but the last, or of spaces alone."""
        text = stretch.replace(" ", SPACE)
        out: list[int] = []
        for piece in self.merged(text if stretch.isspace() and not stretch.strip(" ") else SPACE + text):
            if (i := self.ids.get(piece)) is not None:
                out.append(i)
            else:
                out.extend(self.byte_ids[b] for b in piece.encode())
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, without begin or end ids."""
        if not text:
            return []
        if len(self.known) > REMEMBERED:
            self.known.clear()
        stretches = text.replace(SPACE, " ").split(" ")
        if "" in stretches:  # spaces that repeat, or stand at an end
            words, stretches, gap = stretches, [], ""
            for word in words:
                if word:
                    stretches.append(gap + word)
                    gap = ""
                else:
                    gap += " "
            if gap:
                stretches.append(gap)
        return list(chain.from_iterable(map(self.known.__getitem__, stretches)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space put before it."""
        raw = b"".join(map(self.surfaces.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_vocabulary(model_file: str) -> MergeVocabulary:
    """The vocabulary that all tasks of a Python worker use, with what it remembers."""
    return MergeVocabulary(model_file)


ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _digests(model_file: str) -> Callable[[], Callable[..., tuple]]:
    def start() -> Callable[..., tuple]:
        vocabulary = shared_vocabulary(model_file)
        decimal = [str(i) for i in range(len(vocabulary.surfaces))]

        def per_row(doc_id: int | None, text: str | None) -> tuple:
            ids = vocabulary.encode(text or "")
            listed = ",".join(map(decimal.__getitem__, ids))
            decoded = vocabulary.decode(ids)
            return doc_id, len(ids), sha256(listed.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()

        return per_row

    return start


def encoded_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text) for every row.  Null texts count as empty
    and have no tokens.
    """
    return map_rows(docs.selectExpr("cast(doc_id AS long) doc_id", "text"), _digests(model_file), ENCODED)


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The ids of every text of ``docs`` (doc_id, source, text), ready for training.

    Returns doc_id, source, n_tokens and ids.  Rows that repeat a document are encoded
    each time.  Null texts count as empty and have no tokens.
    """

    def start() -> Callable[..., tuple]:
        vocabulary = shared_vocabulary(model_file)

        def per_row(doc_id: int | None, source: str | None, text: str | None) -> tuple:
            ids = vocabulary.encode(text or "")
            return doc_id, source, len(ids), ids

        return per_row

    schema = "doc_id long, source string, n_tokens long, ids array<int>"
    columns = docs.selectExpr("cast(doc_id AS long) doc_id", "cast(source AS string) source", "text")
    return map_rows(columns, start, schema)


def document_pieces(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Encode all documents; ``vocabularies`` is the tokenizer folder, by default TOKENIZER_DIR."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    return encoded_digests(read_table(spark, tables, "documents"), os.path.join(folder, MODEL_FILE))
