"""Encoding and decoding with merge-type piece vocabularies (models of the sentencepiece library).

A word starts as single characters.  An agenda of adjacent pairs, best score
first, merges them until no pair is in the vocabulary; characters left over
become bytes.  No piece holds a word mark after other characters, so words are
encoded apart from each other and kept, the short ones many at a time.  Every
word met for the first time in a worker is checked against the library, an
Arrow batch at a time.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tripwise.llm.common import once_per_worker
from tripwise.session import ship_by_value

ship_by_value(__name__)

MARK = "▁"  # stands for a space
#: Words remembered per worker; twice as many at most are held.
REMEMBERED = 300_000
#: Longer words are merged one by one.
SHORT_WORD = 24
#: Characters without a piece stand for themselves, above all ids.
UNKNOWN = 1 << 24
#: Place in the agenda of pairs that are not to be merged.
NEVER = 1 << 40
#: Texts sent back to Spark at a time, to bound the size of a batch of ids.
ROWS_TOGETHER = 500


class PieceBpe:
    """Encoder and decoder for one model file; expects a vocabulary of merges with byte pieces and no other normalisation than the word marks."""

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {library.id_to_piece(i): (-library.get_score(i), i) for i in ids if i not in special and not library.is_byte(i)}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.pieces):
            raise ValueError("pieces of this vocabulary span several words")
        raw = [b"" if i in special else library.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        for b, i in enumerate(self.bytes):
            raw[i] = bytes([b])
        self.raw = pa.array(raw, pa.large_binary())
        self._learn_pairs()
        #: Ids of the words met so far, as 32-bit integers.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn_pairs(self) -> None:
        """Tables of the characters' ids, and of all pairs of pieces that form a piece, with its place in order of score."""
        self.characters = UNKNOWN + np.arange(0x110000)
        place = {score: k for k, score in enumerate(sorted({score for score, _ in self.pieces.values()}))}
        pairs = []
        for piece, (score, i) in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
            for k in range(1, len(piece)):
                left, right = self.pieces.get(piece[:k]), self.pieces.get(piece[k:])
                if left and right:
                    pairs.append((left[1] << 32 | right[1], place[score], i))
        self.pairs, self.places, self.joined = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()

    @classmethod
    def of(cls, path: str) -> PieceBpe:
        return once_per_worker(("piece_bpe", path), lambda: cls(path))

    def merge(self, word: str) -> list[int]:
        """Ids of one word with its marks."""
        pieces, symbols = self.pieces, list(word)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = [(pieces[pair][0], k, pair) for k, pair in enumerate(map("".join, zip(symbols, symbols[1:]))) if pair in pieces]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = nearest = after[right]
            if nearest < len(symbols):
                before[nearest] = left
            for a, b in ((before[left], left), (left, nearest)):
                if a >= 0 and b < len(symbols) and (joined := symbols[a] + symbols[b]) in pieces:
                    heappush(agenda, (pieces[joined][0], a, joined))
        out = []
        for symbol in filter(None, symbols):
            known = pieces.get(symbol)
            out += [known[1]] if known else [self.bytes[b] for b in symbol.encode()]
        return out

    def _agenda(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of pairs in the agenda, ``NEVER`` for those that form no piece, and the pieces they form."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.places[at], NEVER), self.joined[at]

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Ids of words with their marks, as 32-bit integers."""
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        length = np.fromiter(map(len, words), np.int64, len(words))
        ends = length.cumsum()
        alone = length > SHORT_WORD
        out = [b""] * len(words)
        for k in np.flatnonzero(alone):
            out[k] = np.array(self.merge(words[k]), np.int32).tobytes()
        for low in range(0, SHORT_WORD, 4):
            rows = np.flatnonzero(~alone & (length > low) & (length <= low + 4))
            cells = np.arange(low + 4)
            places = np.minimum((ends - length)[rows, None] + cells, len(symbols) - 1)
            self._merge_rows(rows, np.where(cells < length[rows, None], symbols[places], -1), out)
        return out

    def _merge_rows(self, rows: np.ndarray, symbols: np.ndarray, out: list[bytes]) -> None:
        """Merge words side by side, each the first pair of its agenda at a time; -1 fills up the shorter ones."""
        agenda, joined = self._agenda(symbols[:, :-1], symbols[:, 1:])
        cells = np.arange(symbols.shape[1])
        while len(rows):
            at = agenda.argmin(1)
            live = agenda[np.arange(len(rows)), at] < NEVER
            ready = symbols[~live]
            ids = ready[ready >= 0].astype(np.int32)
            ends = (ready >= 0).sum(1).cumsum()
            if ids.max(initial=0) >= UNKNOWN:
                ids, ends = self._as_bytes(ids, ends)
            flat, ends = ids.tobytes(), (4 * ends).tolist()
            for k, a, b in zip(rows[~live].tolist(), [0, *ends], ends):
                out[k] = flat[a:b]
            rows, symbols, agenda, joined, at = (x[live] for x in (rows, symbols, agenda, joined, at))
            every = np.arange(len(rows))
            symbols[every, at] = joined[every, at]
            # what stands behind the pair moves up by one
            source = np.minimum(cells + (cells > at[:, None]), cells[-1])
            symbols = np.take_along_axis(symbols, source, 1)
            symbols[:, -1] = -1
            source = np.minimum(source[:, :-1], cells[-1] - 1)
            agenda, joined = np.take_along_axis(agenda, source, 1), np.take_along_axis(joined, source, 1)
            agenda[:, -1] = NEVER
            for beside in (at - 1, at):
                some = np.flatnonzero((beside >= 0) & (beside < cells[-1]))
                k = beside[some]
                agenda[some, k], joined[some, k] = self._agenda(symbols[some, k], symbols[some, k + 1])

    def _as_bytes(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with byte pieces in place of unknown characters, and the ``ends`` of the words among them."""
        at = np.flatnonzero(ids >= UNKNOWN)
        codes = ids[at] - UNKNOWN
        width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        size = np.ones(len(ids), np.int64)
        size[at] = width
        after = np.append(0, size.cumsum())
        out = np.repeat(ids, size)
        data = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        out[out >= UNKNOWN] = np.array(self.bytes, np.int32)[data]
        return out, after[ends]

    def _split(self, text: str) -> list[str]:
        """The words of a text, without their first mark."""
        words = text.split(" ")
        if MARK in text or "" in words:
            return [w[1:] for w in re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", MARK + text.replace(" ", MARK))] if text else []
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers, without an end id."""
        split = [self._split(text) for text in texts]
        if len(self.words) >= REMEMBERED:
            self.older, self.words = self.words, {}
        words = self.words
        new = set(chain.from_iterable(split)).difference(words)
        for word in new & self.older.keys():
            words[word] = self.older[word]
        new = [word for word in new if word not in words]
        for word, own, checked in zip(new, self.merge_all([MARK + word for word in new]), self.library.encode(new, num_threads=1)):
            checked = array("i", checked).tobytes()
            # the library gives an empty text no ids at all
            words[word] = own if own == checked or not word else checked
        return [b"".join([words[w] for w in own]) for own in split]

    def decode(self, ids: pa.Array, ends: np.ndarray) -> list[str]:
        """The texts of ``ids``, cut at ``ends`` (from 0 on): bytes that are no UTF-8 become replacement characters."""
        raw = self.raw.take(ids)
        data = raw.buffers()[2] or b""
        places = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset :][ends] if len(ids) else ends
        texts = [str(memoryview(data)[a:b], "utf-8", "replace") for a, b in zip(places, places[1:])]
        return [text.removeprefix(" ") for text in texts]


def encode(documents: DataFrame, model: str, end: bool = True) -> DataFrame:
    """``documents`` with ``ids`` in place of ``text``; null text counts as empty.  ``end`` adds the end id."""
    kept = [c for c in documents.columns if c not in ("text", "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = PieceBpe.of(model)
        last = array("i", [bpe.library.eos_id()] if end else []).tobytes()
        for whole in batches:
            for k in range(0, len(whole), ROWS_TOGETHER):
                batch = whole.slice(k, ROWS_TOGETHER)
                ids = [x + last for x in bpe.encode([t or "" for t in batch["text"].to_pylist()])]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), lists], [*kept, "ids"])

    schema = documents.select(*kept).schema
    return documents.select(*kept, "text").mapInArrow(run, schema.add("ids", _kind("array<int>")))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``text`` beside ``ids``; null ids give an empty text."""
    kept = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = PieceBpe.of(model)
        for whole in batches:
            for k in range(0, len(whole), ROWS_TOGETHER):
                batch = whole.slice(k, ROWS_TOGETHER)
                ids = batch["ids"]
                ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                texts = bpe.decode(ids.flatten(), ends)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return encoded.select(*kept).mapInArrow(run, encoded.select(*kept).schema.add("text", "string"))


def _kind(ddl: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(f"x {ddl}")[0].dataType
