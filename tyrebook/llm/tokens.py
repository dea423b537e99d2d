"""Token ids of whole texts, with every distinct word encoded once per worker.

Both kinds of byte-level BPE vocabularies this library is used with start a new
piece at a space that stands before a non-space character.  A text's ids are
therefore the ids of its space-separated parts in order, and a part seen before
costs one dictionary lookup.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A worker's known words take about 200 bytes each, so 80 MB at most.
CACHED_WORDS = 400_000
CACHED_LENGTH = 40
#: Letters, then only marks that never join them in one piece.
_PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]*)")
#: Words with single line ends between them.
_BROKEN = re.compile(r"\S+(\n\S+)+")
_LINE = re.compile(r"(?=\n)")
_SPACED = re.compile(r" \s| $")
_CUT = re.compile(r" (?=\S)")
#: Tried on each vocabulary before the short ways are used.
_TRIED_WORDS = ("The", "running", "Ünlü", "straße", "Élève")
_TRIED_MARKS = ("", ",", ".", "&&&", "!!")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder(dict):
    """Maps a part that follows a space to its packed ids; fills itself on first use."""

    def __init__(self, path: str, kind: str):
        super().__init__()
        self.kind = kind
        self.tokenizer = Tokenizer.from_file(path)
        self._letters = _byte_letters()
        self._normalizer, self._model = self.tokenizer.normalizer, self.tokenizer.model
        self._lowers = self._normalizer is not None and self._normalizer.normalize_str("AbC") == "abc"
        self._space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self._marks: dict[str, bytes] = {}
        # The short way holds only for vocabularies that keep a run of letters together.
        self._short = all(self._word(w, m) == self._whole(f" {w}{m}") for w in
                          _TRIED_WORDS for m in _TRIED_MARKS)
        self._line_end = self._whole("\na")[:-len(self._whole("a"))]
        self._short_lines = self._short and all(
            self._line_end + self._word(w, m, "") == self._whole(f"\n{w}{m}") for w in _TRIED_WORDS for m in _TRIED_MARKS)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return array(self.kind, ids).tobytes()

    def _word(self, letters: str, mark: str, before: str | None = None) -> bytes:
        """Ids of a run of letters behind a space (or ``before``), and of the mark after it."""
        before = self._space if before is None else before
        ids = self.get(letters) if before == self._space else None
        if ids is None:
            ids = self._letters_alone(letters, before)
        if mark and mark not in self._marks:
            self._marks[mark] = self._whole(f"a{mark}")[len(self._whole("a")):]
        return ids + self._marks[mark] if mark else ids

    def _letters_alone(self, letters: str, before: str) -> bytes:
        if letters.isascii():
            letters = letters.lower() if self._lowers else letters
        else:
            if self._normalizer is not None:
                letters = self._normalizer.normalize_str(letters)
            letters = letters.encode().decode("latin-1").translate(self._letters)
        return array(self.kind, [t.id for t in self._model.tokenize(before + letters)]).tobytes()

    def _plain(self, part: str, start: int = 0) -> re.Match | None:
        """Letters and marks of a part, unless it has signs that a vocabulary splits from letters."""
        found = _PLAIN.fullmatch(part, start)
        if found and not found[1].isascii():
            letters = found[1] if self._normalizer is None else self._normalizer.normalize_str(found[1])
            return found if found[1].isalpha() and letters.isalpha() else None
        return found

    def __missing__(self, part: str) -> bytes:
        if part[0] == "\n":  # stands for a line's first word, with the line end before it
            plain = self._plain(part, 1) if self._short_lines else None
            ids = self._line_end + self._word(*plain.groups(), "") if plain else self._whole(part)
        elif self._short and (plain := self._plain(part)):
            ids = self._word(*plain.groups())
        elif self._short and _BROKEN.fullmatch(part):
            return b"".join(self[w] for w in _LINE.split(part))
        else:
            ids = self._whole(f" {part}")
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids without added special tokens, as packed unsigned integers."""
        if not text:
            return b""
        parts = _CUT.split(text) if _SPACED.search(text) else text.split(" ")
        first = self._whole(parts[0]) if parts[0] else b""
        return first + b"".join(map(self.__getitem__, parts[1:]))


@lru_cache(maxsize=1)
def text_encoder(path: str, kind: str = "I") -> TextEncoder:
    """One encoder per worker and tokenizer file; ``kind`` is the array type of an id."""
    return TextEncoder(path, kind)


def id_type(path: str) -> str:
    """The narrowest unsigned type (NumPy name) that holds every id of a vocabulary."""
    return "uint16" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "uint32"


def array_kind(dtype: str) -> str:
    return np.dtype(dtype).char
