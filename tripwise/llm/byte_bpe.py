"""Byte-level BPE ids by the tokenizers library, with the words of a text kept between texts.

A token never spans the step from a non-space character to a space, so a text
can be cut there and each piece encoded once per worker.  Texts in which a
space has other white space on both sides are cut by the tokenizer's own
pattern instead.  Texts that contain an added token, such as the mark for the
end of a text, are left to the library, which gives the token's own id.
"""

from __future__ import annotations

from array import array
from codecs import charmap_decode
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

from tripwise.llm.common import once_per_worker
from tripwise.session import ship_by_value

ship_by_value(__name__)

#: Published split pattern of this kind of vocabulary: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered per worker; twice as many at most are held.
REMEMBERED = 400_000


def _byte_letters() -> str:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    letters = {b: b for b in printable} | {b: 256 + k for k, b in enumerate(rest)}
    return "".join(chr(letters[b]) for b in range(256))


class _Uncut(Exception):
    """The text has a space with other white space beside it."""


class _Words(dict[str, bytes]):
    """The ids of words behind a space, made when they are first asked for or taken from ``older`` ones."""

    def __init__(self, make: Callable[[str], bytes], older: dict[str, bytes]):
        self.make, self.older = make, older

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.make(word)
        return ids


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids, the same as the library's without tokens around the text."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.split = regex.compile(PATTERN).findall
        self.words = _Words(self._behind_space, {})
        self.pieces: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> ByteBpe:
        return once_per_worker(("byte_bpe", path), lambda: cls(path))

    def _piece(self, piece: str) -> bytes:
        letters, _ = charmap_decode(piece.encode(), "strict", self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _behind_space(self, word: str) -> bytes:
        if word.isalpha():  # the pattern takes it whole
            return self._piece(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uncut
        return self._exact(" " + word)

    def _exact(self, text: str) -> bytes:
        out = []
        for piece in self.split(text):
            if piece[0] == " " and (word := piece[1:]).isalpha():
                out.append(self.words[word])
                continue
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) >= REMEMBERED:
                    self.pieces = {}
                ids = self.pieces[piece] = self._piece(piece)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) >= REMEMBERED:
            self.words.older = {}
            self.words = _Words(self._behind_space, self.words)
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self._exact(text)
        try:
            return self._exact(first) + b"".join(map(self.words.__getitem__, rest))
        except _Uncut:
            return self._exact(text)
