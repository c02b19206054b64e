"""Splitting whole texts into a tokenizer's pieces, and working on distinct pieces only.

Byte-pair tokenizers cut a text into pieces (a word with its space, a number, a run of
punctuation) and encode each piece on its own. A corpus repeats its pieces, so a slice of
texts is cut by array operations over character classes, and only pieces not met before in
the task are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

from tidyload.llm.arrays import SubstringHashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: after an apostrophe that starts a piece, these letters end it
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
#: distinct pieces that a task remembers at most; then it starts anew
REMEMBERED = 400_000


_classes: list[np.ndarray] = []


def character_classes() -> np.ndarray:
    """The class of every code point, as the regular expressions of tokenizers have them."""
    if _classes:
        return _classes[0]
    classes = np.zeros(0x110000, np.uint8)
    codes = np.arange(0x110000, dtype=np.uint32)
    every = codes[(codes < 0xD800) | (codes >= 0xE000)].tobytes().decode("utf-32-le")
    for number, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            a, b = (i + (0x800 if i >= 0xD800 else 0) for i in (run.start(), run.end() - 1))
            classes[a : b + 1] = number
    _classes.append(classes)
    return classes


def _contraction_ends(codes: np.ndarray, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For apostrophes at ``at``: where the contraction ends, or -1; texts end at ``limit``."""
    padded = np.concatenate((codes, np.zeros(3, codes.dtype)))
    ends = np.full(len(at), -1)
    for letters in reversed(CONTRACTIONS):
        fits = at + len(letters) < limit
        for i, letter in enumerate(letters, 1):
            fits &= padded[at + i] == ord(letter)
        ends[fits] = at[fits] + len(letters) + 1
    return ends


def piece_starts(codes: np.ndarray, offsets: np.ndarray, keep_spaces: bool) -> np.ndarray:
    """Where pieces start. The texts lie between ``offsets``.

    With ``keep_spaces``, a single space joins the run after it, a longer run of white space
    gives up its last character, and numbers are runs. Otherwise each number is a piece and
    runs of white space are pieces of their own, for the caller to drop.
    """
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = character_classes()[codes]
    begins = np.ones(len(codes), bool)
    begins[1:] = kind[1:] != kind[:-1]
    if not keep_spaces:
        begins |= kind == NUMBER
    begins[offsets[:-1][offsets[:-1] < len(codes)]] = True
    text_start = np.zeros(len(codes) + 1, bool)
    text_start[offsets] = True
    # apostrophes that start a piece: not in a run of punctuation, no space joined to them
    quote = np.flatnonzero(begins & (codes == ord("'")))
    if keep_spaces:
        joined = (codes[quote - 1] == ord(" ")) & ~text_start[quote] & (quote > 0)
        quote = quote[~joined]
    ends = _contraction_ends(codes, quote, offsets[np.searchsorted(offsets, quote, "right")])
    quote, ends = quote[ends > 0], ends[ends > 0]
    begins[quote + 1] = False
    inside = ends[ends < len(codes)]
    begins[inside] = True
    if keep_spaces:
        # the last white space before other characters leaves its run; a space joins them
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~text_start[1:-1])
        begins[last] = True
        begins[last[codes[last] == ord(" ")] + 1] = False
    return np.flatnonzero(begins)


class PieceMemory:
    """What a task knows about distinct pieces: one integer each, kept in arrays sorted by the
    pieces' hashes."""

    def __init__(self):
        self._hashes = SubstringHashes(0x110000)
        self.forget()

    def __len__(self) -> int:
        return len(self._known)

    def forget(self) -> None:
        self._known, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, describe: Callable[[list[str]], Iterable[int]]) -> np.ndarray:
        """The integer of each piece, from ``describe`` for pieces not met before."""
        self._hashes.load(codes)
        distinct, first, which = np.unique(self._hashes.of(starts, ends), return_index=True, return_inverse=True)
        if len(self) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self._known, distinct)
        new = np.flatnonzero(at == np.searchsorted(self._known, distinct, "right"))
        if len(new):
            whole = codes.tobytes().decode("utf-32-le")
            texts = [whole[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            numbers = np.fromiter(describe(texts), np.int64, len(texts))
            self._known = np.insert(self._known, at[new], distinct[new])
            self._numbers = np.insert(self._numbers, at[new], numbers)
            at = np.searchsorted(self._known, distinct)
        return self._numbers[at][which]


def special_cuts(text: str, specials: Sequence[str]) -> Iterator[tuple[str, bool]]:
    """``text`` cut at the special strings it holds: (part, is it special)."""
    found = regex.split("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")", text)
    return ((part, i % 2 == 1) for i, part in enumerate(found) if part)


def take_runs(flat: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[at[i]:at[i + 1]]`` for each i of ``which``, joined, and their offsets."""
    lengths = at[which + 1] - at[which]
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return flat[np.arange(offsets[-1]) + np.repeat(at[which] - offsets[:-1], lengths)], offsets


#: plain words given to the tokenizer as one text
WORDS_AT_ONCE = 512
#: other pieces whose encodings are held at once
PIECES_AT_ONCE = 4096


def encode_pieces(model: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces joined, and each piece's number of ids."""
    parts, lengths = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
    for first in range(0, len(texts), PIECES_AT_ONCE):
        ids = [e.ids for e in model.encode_batch_fast(texts[first : first + PIECES_AT_ONCE], add_special_tokens=False)]
        lengths[first : first + len(ids)] = list(map(len, ids))
        parts.append(np.fromiter(chain.from_iterable(ids), np.int64))
    return np.concatenate(parts), lengths


def encode_words(model: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``encode_pieces`` for byte-level tokenizers, which cut a text of words with a space
    before each into just these words: many are encoded at once."""
    plain = np.fromiter((t[0] == " " and t[1:].isalpha() for t in texts), bool, len(texts))
    words, others = np.flatnonzero(plain).tolist(), np.flatnonzero(~plain).tolist()
    groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
    found = model.encode_batch(["".join([texts[i] for i in g]) for g in groups], add_special_tokens=False)
    lengths, parts = np.zeros(len(texts), np.int64), []
    for group, encoded in zip(groups, found):
        lengths[group] = np.bincount(encoded.word_ids, minlength=len(group))
        parts.append(np.array(encoded.ids, np.int64))
    rest, lengths[others] = encode_pieces(model, [texts[i] for i in others])
    flat, order = np.concatenate([*parts, rest]), np.array(words + others, np.int64)
    at = np.zeros(len(texts) + 1, np.int64)
    at[1:] = np.cumsum(lengths[order])
    back = np.argsort(order)
    return take_runs(flat, at, back)[0], lengths


class PieceIds:
    """Token ids of pieces, by ``encode`` for pieces not met before in the task: it gives
    the ids of all its pieces joined, and how many each piece has.

    The memory holds no reference back, so that all of it is free as soon as the task ends:
    a worker process goes on to other tasks, long before Python looks for cycles."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode, self._slots = encode, 0
        self._memory = PieceMemory()

    def _store(self, texts: list[str]) -> range:
        ids, lengths = self._encode(texts)
        if not len(self._memory):
            self._flat, self._at, self._slots = np.zeros(0, np.int64), np.zeros(1, np.int64), 0
        self._flat = np.concatenate((self._flat, ids))
        self._at = np.concatenate((self._at, self._at[-1] + np.cumsum(lengths)))
        first, self._slots = self._slots, self._slots + len(texts)
        return range(first, self._slots)

    def of(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces joined, and the pieces' offsets in them."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        slots = self._memory.of(codes, starts, ends, self._store)
        return take_runs(self._flat, self._at, slots)


def joined_codes(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all parts in one array, and the parts' offsets."""
    offsets = np.concatenate(([0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))))
    return np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32), offsets.astype(np.int64)


def cut_specials(texts: Sequence[str], specials: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts as parts without special strings: (parts, each part's text, the special string
    that follows each part as its number in ``specials``, or -1)."""
    parts, owner, after = [], [], []
    for i, text in enumerate(texts):
        number = -1
        for part, special in special_cuts(text, specials) if any(s in text for s in specials) else ((text, False),):
            if special:
                number = specials.index(part)
                parts.append("")
            else:
                number = -1
                parts.append(part)
            owner.append(i)
            after.append(number)
    return parts, np.array(owner, np.int64), np.array(after, np.int64)
