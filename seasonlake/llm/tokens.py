"""Exact token ids of whole texts, encoding every distinct word once.

Both kinds of tokenizer used here never merge across a boundary between a
word and the blanks after it, nor across one between ASCII letters, digits and
marks, apostrophes aside. So the texts of a batch are cut there, each distinct
piece is encoded once, and the ids are put back together by array operations.
Texts where that doesn't hold (unusual blanks that count) are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = r"\x20\x09-\x0D"
BLANKS = " \t\n\v\f\r"
#: Blanks beyond the ASCII ones; they may join a run of blanks, so where blanks count such texts aren't cut.
OTHER_BLANK = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: A word of common letters between at most one blank and some marks: three tokens' worth of text that never mix.
PLAIN = re.compile("([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-`{-~]*)")


def byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """For each byte, a bit for its kind and the bits of the kinds before which a text may be cut behind it."""
    other, blank, letter, digit, mark, apostrophe = (1 << k for k in range(6))
    kind, cut_before = np.full(256, other, np.uint8), {other: blank, blank: 0, letter: blank | digit | mark | apostrophe, apostrophe: blank}
    cut_before |= {digit: blank | letter | mark | apostrophe, mark: blank | letter | digit}
    for byte in range(0x21, 0x7F):
        kind[byte] = letter if chr(byte).isalpha() else digit if chr(byte).isdigit() else mark
    kind[ord("'")] = apostrophe
    kind[list(BLANKS.encode())] = blank
    return kind, np.array([cut_before[k] for k in kind.tolist()], np.uint8)


KIND, CUT_BEFORE = byte_kinds()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class Pieces(dict[str, bytes]):
    """The ids of every piece seen, learned when first asked for.

    When ``most`` pieces are known, new ones are encoded but no longer kept;
    frequent words come early, so most lookups still succeed.
    """

    def __init__(self, path: str, blanks_count: bool, most: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # the name of a special token inside a text is ordinary text
        self.blanks_count, self.most, self.letters = blanks_count, most, byte_letters()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if plain := PLAIN.fullmatch(piece):
            blank, word, marks = plain.groups()
            if blank == " ":
                blank, word = "", blank + word
            if word == piece:
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(self.spelled(word))]).tobytes()
            else:
                ids = (self[blank] if blank else b"") + self[word] + (self[marks] if marks else b"")
        else:
            ids = self.whole(piece)
        if len(self) < self.most:
            self[piece] = ids
        return ids

    def spelled(self, word: str) -> str:
        """A plain word in the letters of the vocabulary."""
        if not self.blanks_count:
            word = word.lower()
        if word.isascii():
            return word.replace(" ", self.letters[0x20])
        return word.encode().decode("latin-1").translate(self.letters)

    def all(self, pieces: pa.StringArray) -> list[bytes]:
        """The ids of each piece. Where blanks and capitals don't count, pieces that only differ in them are learned once."""
        if not self.blanks_count:
            pieces = pc.utf8_ltrim(pieces, BLANKS)
            pieces = pc.if_else(pc.string_is_ascii(pieces), pc.ascii_lower(pieces), pieces)
        return [self[p] for p in pieces.to_pylist()]


def pieces_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts in order, and where each text's pieces begin (one more entry for the end)."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = CUT_BEFORE[data[:-1]] & KIND[data[1:]]
    begins[bounds - bounds[0]] = True
    starts = np.flatnonzero(begins).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)), np.searchsorted(starts, bounds - bounds[0])


#: Bytes of text to encode together, about: more have more words in common, fewer take less memory.
TOGETHER = 8 << 20


class Encoder:
    """Turns texts into token ids, as little-endian unsigned 32-bit bytes.

    ``blanks_count`` tells whether blanks are part of the tokens (and letters
    keep their case) or only separate words (and letters are lowered).
    """

    def __init__(self, path: str, blanks_count: bool, remembered: int = 700_000) -> None:
        self.pieces = Pieces(path, blanks_count, remembered)
        self.vocabulary = self.pieces.tokenizer.get_vocab_size()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; a null text has none."""
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, texts: pa.StringArray) -> list[bytes]:
        """Ids of each text. What this holds meanwhile is several times the texts' size."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        whole = {}
        if self.pieces.blanks_count:
            uncut = pc.match_substring_regex(texts, OTHER_BLANK)
            whole = {i: self.pieces.whole(texts[i].as_py()) for i in np.flatnonzero(uncut).tolist()}
            texts = pc.if_else(uncut, "", texts) if whole else texts
        if not pc.sum(pc.binary_length(texts)).as_py():
            return [whole.get(i, b"") for i in range(len(texts))]
        pieces, first = pieces_of(texts)
        coded = pieces.dictionary_encode()
        known = self.pieces.all(coded.dictionary)
        sizes, codes = np.array([len(ids) // 4 for ids in known]), coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[codes])))
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[places].tobytes()
        return [whole.get(i) or ids[a:b] for i, (a, b) in enumerate(pairwise((4 * ends[first]).tolist()))]


#: Seconds that an encoder is kept for the next task.
KEPT_S = 5.0
_kept: dict[tuple[str, bool], Encoder] = {}
_releases: dict[tuple[str, bool], Timer] = {}


@contextmanager
def encoder(path: str, blanks_count: bool) -> Iterator[Encoder]:
    """One encoder per Python worker and file, shared by tasks that follow each other.

    Workers outlive a job and go on to others, so what an encoder has learned is
    released when no task asks for it any more.
    """
    key = path, blanks_count
    if key in _releases:
        _releases.pop(key).cancel()
    found = _kept.pop(key, None) or Encoder(path, blanks_count)
    try:
        yield found
    finally:
        _kept[key] = found
        _releases[key] = Timer(KEPT_S, _kept.pop, (key, None))
        _releases[key].daemon = True
        _releases[key].start()
