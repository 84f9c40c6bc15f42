"""Encoding of whole texts into token ids, fast enough for a corpus.

A tokenizer first splits a text into pieces that it then encodes one by one.
Words repeat, so each worker keeps the ids of the words it has met and encodes
only new ones. Texts are split, and their words looked up, many at a time on
their UTF-8 bytes. A text is split only where the tokenizer itself always
splits, hence the ids are the same as those of the whole text. Texts that hold a
special token such as <|endoftext|>, or a blank outside ASCII, are left to the
tokenizer as they are.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

# A blank outside ASCII, as Unicode defines it.
_RARE_BLANK = re.compile("[\x85\xa0  -     　]")
_PLAIN_WORD = re.compile(r"\x20?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Classes of bytes. A run of letters always ends a piece before one of the marks.
_BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_LETTER = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)))

# Words remembered per worker, and the longest one worth remembering.
REMEMBERED = 800_000
LONGEST = 64
# Characters of text handled at once; one longer text is handled alone.
CHARS_AT_ONCE = 4_000_000

_WIDE = 16  # bytes of a word that are compared as two integers
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _sorted_words(low: np.ndarray, high: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal words side by side, and where in it another word begins."""

    def changes(order: np.ndarray, *parts: np.ndarray) -> np.ndarray:
        found = np.ones(len(order), dtype=bool)
        found[1:] = False
        for part in parts:
            part = part[order]
            found[1:] |= part[1:] != part[:-1]
        return found

    key = (low * np.uint64(0x9E3779B97F4A7C15)) ^ ((high + size.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(key)
    new = changes(order, low, high, size)
    if (new != changes(order, key)).any():  # two words share a key
        order = np.lexsort((size, high, low))
        new = changes(order, low, high, size)
    return order, new


def _distinct_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Which distinct word each ``data[start:end]`` is, and those words."""
    eight = np.ndarray((len(data) + 8,), "<u8", data + bytes(_WIDE), strides=(1,))
    sizes = ends - starts
    which = np.empty(len(starts), dtype=np.int64)
    short = np.flatnonzero(sizes <= _WIDE)
    at, size = starts[short], sizes[short]
    low = eight[at] & _KEPT[np.minimum(size, 8)]
    high = eight[np.minimum(at + 8, len(data))] & _KEPT[np.maximum(size - 8, 0)]
    order, new = _sorted_words(low, high, size)
    which[short[order]] = np.cumsum(new) - 1
    chosen = short[order[new]]
    words = [data[s:e] for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist())]
    long = np.flatnonzero(sizes > _WIDE)
    numbers: dict[bytes, int] = {}
    for i, s, e in zip(long.tolist(), starts[long].tolist(), ends[long].tolist()):
        which[i] = numbers.setdefault(data[s:e], len(words) + len(numbers))
    return which, words + list(numbers)


class Encoder:
    """Turns texts into ids, given as little-endian unsigned 32-bit integers.

    With ``plain_specials`` the strings of special tokens are text like any other.
    """

    def __init__(self, tokenizer_path: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = [] if plain_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words are encoded on their own, after lower-casing, where none is special.
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies keep blanks and attach one space to the next word.
        self.with_blanks = bool(self._ids(["\n"])[0])
        # How the vocabulary spells a blank and each plain letter.
        letters = [chr(c) for c in range(0x20, 0x100) if c == 0x20 or _PLAIN_WORD.fullmatch(chr(c))]
        self.spelling = {ord(c): self._spelled(c + "a").removesuffix(self._spelled("a")) for c in letters}
        # Where case makes no difference, texts are lower-cased first. Only the
        # Greek sigma depends on its neighbours.
        self.one_case = self._spelled("A") == self._spelled("a")
        # Ids of the words met lately, and of those met before them.
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def _spelled(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _encoded(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of each word. A word of plain letters is one piece and goes straight to the vocabulary."""
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        others = []
        for word in words:
            text = word.decode()
            if _PLAIN_WORD.fullmatch(text):
                yield word, array("I", [t.id for t in tokenize(text.translate(spelling))]).tobytes()
            else:
                others.append((word, text))
        yield from zip((w for w, _ in others), self._ids([t for _, t in others]))

    def _lookup(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words. When full, the words not met lately are forgotten."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = earlier.get(words[i])
        new = dict(self._encoded([words[i] for i in missing if found[i] is None]))
        for i in missing:
            if found[i] is None:
                found[i] = new[words[i]]
            if len(words[i]) <= LONGEST:
                known[words[i]] = found[i]
        return found

    def _pieces(self, data: bytes, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of what can be encoded on its own; texts span ``first`` to ``last``."""
        codes = np.frombuffer(data, dtype=np.uint8)
        blank, letter = _BLANK[codes], _LETTER[codes]
        # The letters from U+00C0 to U+00FF have two bytes.
        pair = np.flatnonzero(codes[:-1] == 0xC3) + 1
        letter[pair] = (codes[pair] != 0x97) & (codes[pair] != 0xB7)
        start = np.zeros(len(codes), dtype=bool)
        start[1:] = letter[:-1] & _MARK[codes[1:]]
        if not self.with_blanks:
            start[1:] |= blank[:-1]
            start[first] = True
            end = np.ones(len(codes), dtype=bool)
            end[:-1] = start[1:] | blank[1:]
            return np.flatnonzero(start & ~blank), np.flatnonzero(end & ~blank) + 1
        # A word takes the one space before it; other blanks before it end with a piece of their own.
        start[1:] |= blank[:-1] & ~blank[1:] & (codes[:-1] != 0x20)
        start[1:] |= blank[1:] & ~blank[:-1]
        before_word = blank[:-1] & ~blank[1:]
        before_word[last[last < len(codes)] - 1] = False
        start[:-1] |= before_word
        # The last blank of a text belongs to the blanks before it.
        start[first] = True
        starts = np.flatnonzero(start)
        return starts, np.append(starts[1:], len(codes))

    def _all_ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        edges = np.r_[0, np.cumsum([len(t) for t in texts], dtype=np.int64)]
        if not data:
            return np.zeros(0, dtype="<u4"), np.zeros(len(texts), dtype=np.int64)
        filled = edges[1:] > edges[:-1]
        starts, ends = self._pieces(data, edges[:-1][filled], edges[1:][filled])
        which, words = _distinct_words(data, starts, ends)
        ids = self._lookup(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        count = sizes[which]
        upto = np.r_[0, np.cumsum(count)]
        shift = (np.cumsum(sizes) - sizes)[which] - upto[:-1]
        found = flat[np.repeat(shift, count) + np.arange(upto[-1])]
        return found, np.diff(upto[np.searchsorted(starts, edges)])

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has; null has none."""
        texts = [t or "" for t in texts]
        special = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        whole = {i: self._with_special(texts[i]) for i in special}
        rare = [i for i, t in enumerate(texts) if i not in special and not t.isascii() and _RARE_BLANK.search(t)]
        whole |= zip(rare, self._ids([texts[i] for i in rare]))
        lower = lambda t: t.lower() if self.one_case and "\u03a3" not in t else t
        ids, counts = self._all_ids([b"" if i in whole else lower(t).encode() for i, t in enumerate(texts)])
        if not whole:
            return ids, counts
        ends = np.cumsum(counts)
        parts, done = [], 0
        for i in sorted(whole):
            parts += [ids[done : ends[i]], np.frombuffer(whole[i], dtype="<u4")]
            done = ends[i]
            counts[i] = len(whole[i]) // 4
        return np.concatenate([*parts, ids[done:]]), counts

    def _with_special(self, text: str) -> bytes:
        self.tokenizer.encode_special_tokens = False
        try:
            return self._ids([text])[0]
        finally:
            self.tokenizer.encode_special_tokens = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text; null has none."""
        ids, counts = self.encode_all(texts)
        data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        return [data[s:e] for s, e in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str, plain_specials: bool = False) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(tokenizer_path, plain_specials)


def in_portions(items: Iterable, most: int = CHARS_AT_ONCE, size_of: Callable = lambda text: len(text or "")) -> Iterator[list]:
    """Group texts (or other items) in order into lists of about ``most`` characters."""
    held: list = []
    size = 0
    for item in items:
        held.append(item)
        size += size_of(item)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held
