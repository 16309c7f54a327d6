"""Fast subword ids of whole texts with a published BPE vocabulary.

The vocabulary with word ends never joins characters across white space, so the ids of a
text are the ids of its white-space separated chunks in order. Chunks repeat a lot; each
Python worker keeps those it has met in a bounded cache, as packed little-endian 32-bit
ids, and a text's ids are then one join of byte strings.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import regex
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Chunks that need the tokenizer's own normaliser: other scripts, controls, special tokens.
_UNUSUAL = regex.compile(r"[^\x21-\x7E¡-ɏ]|<\|")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def vocabulary_json(path: str | None = None) -> str:
    """The tokenizer file's content, from ``path`` or the folder in ``TOKENIZER_DIR``.

    Read once on the driver and shipped with the tasks (under 2 MB).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordCache(dict):
    """A mapping that makes missing values and keeps at most two generations of ``limit``.

    When one is full it becomes the old one; words still in use move back from there, so
    frequent words stay while the many rare ones go.
    """

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit, self.old = limit, {}

    def make(self, word):
        raise NotImplementedError

    def __missing__(self, word):
        value = self.old.pop(word, None)
        if value is None:
            value = self.make(word)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[word] = value
        return value


class Subwords(WordCache):
    """Maps a white-space free chunk (UTF-8 bytes) to its packed ids."""

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.pieces = _Pieces(self.tokenizer)

    def make(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "replace")
        word = text.rstrip(".,;:!?")
        lower = word.lower()
        if lower.isalpha() and max(word) <= "\u024F":  # most chunks: Latin letters, perhaps with a sign behind
            return self.pieces[lower] + (self.pieces[text[len(word):]] if len(word) < len(text) else b"")
        if _UNUSUAL.search(text):
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(found)}I", *found)
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(unicodedata.normalize("NFC", text).lower())))

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))


class _Pieces(WordCache):
    """Maps a run of letters or of signs to its packed ids."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.letters = tokenizer.model, _byte_letters()

    def make(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
        found = [t.id for t in self.model.tokenize(letters)]
        return struct.pack(f"<{len(found)}I", *found)


#: Seconds after its last task in which a Python worker forgets its vocabularies and words.
KEPT_SECONDS = 5.0
_CACHE: dict[int, Subwords] = {}
_FORGETTING: list[Timer] = []


def worker_subwords(content: str) -> Subwords:
    """This Python worker's cache for a vocabulary, kept from task to task."""
    key = hash(content)
    if key not in _CACHE:
        _CACHE[key] = Subwords(content)
    return _CACHE[key]


@contextmanager
def kept_subwords(content: str) -> Iterator[Subwords]:
    """``worker_subwords`` for the time of a task; forgotten when no other task follows soon.

    Spark runs later stages in the same Python workers, which then have the memory to themselves.
    """
    while _FORGETTING:
        _FORGETTING.pop().cancel()
    try:
        yield worker_subwords(content)
    finally:
        timer = Timer(KEPT_SECONDS, _CACHE.clear)
        timer.daemon = True
        timer.start()
        _FORGETTING.append(timer)
