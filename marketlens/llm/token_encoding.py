"""Token ids of whole texts, word by word.

Public BPE vocabularies never join letters across the start of a word, so a
text's ids are the ids of its words in a row. Words repeat far more often
than texts, so a task keeps the ids of the short words it has met and only
asks the tokenizer for new ones. The result equals encoding the whole text
at once.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An encoder keeps at most twice this many words of at most this many characters, about
# 100 MB, and drops those not met lately. Both bound memory only.
KEPT_WORDS = 200_000
KEPT_LENGTH = 40

# Python and the tokenizers disagree on whether these are white space.
_UNCLEAR = re.compile("[\x1c-\x1f]")
_SPACED_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s").findall
_SPACES_IN_A_ROW = re.compile(r" \s").search
_SPACE_LED_WORDS = re.compile(" +[^ ]*").findall
# Marks text to be encoded as it stands; unmarked words had a space before them.
_EXACT = "\0"

# Words whose parts can go to the merges directly: Latin letters, marks without apostrophes
# and single line breaks. No normaliser changes them but for their case.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
_PLAIN = re.compile(rf"(?:[{_LETTERS}{_MARKS}]|\n(?!\n))+").fullmatch
_PARTS = re.compile(rf"[{_LETTERS}]+|[{_MARKS}]+|\n").findall


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, with a memory of words."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[str], list[int]],
                 parts: Callable[[str], list[str]] = lambda word: []) -> None:
        self._split, self._encode, self._parts = split, encode, parts
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [self._ids(t) for t in texts]

    def _ids(self, text: str) -> bytes:
        words = self._split(text)
        ids = list(map(self._known.get, words))
        if None in ids:
            ids = [self._learnt(w) if found is None else found for w, found in zip(words, ids)]
        return b"".join(ids)

    def _learnt(self, word: str) -> bytes:
        found = self._known.get(word) or self._older.get(word)
        if found is None:
            parts = [] if word.isalpha() else self._parts(word)
            found = (b"".join([self._known.get(p) or self._learnt(p) for p in parts])
                     if len(parts) > 1 else array("I", self._encode(word)).tobytes())
        if len(word) <= KEPT_LENGTH:
            if len(self._known) >= KEPT_WORDS:
                self._older, self._known = self._known, {}
            self._known[word] = found
        return found


def _spaced_words(text: str) -> list[str]:
    """Words of a text for a vocabulary whose words begin with their space."""
    if _EXACT in text or _UNCLEAR.search(text):
        return [_EXACT + text]
    if _SPACES_IN_A_ROW(text):
        return [w[1:] if w[0] == " " and len(w) > 1 else _EXACT + w for w in _SPACED_WORDS(text)]
    words = text.split(" ")
    words[0] = _EXACT + words[0]
    return words


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as it is, others shifted."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


def _tokenizers_encoder(definition: bytes) -> Callable[[], WordEncoder]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    marks = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    spaced = bool(tokenizer.encode(" ", add_special_tokens=False).ids)
    merge, letters = tokenizer.model.tokenize, _byte_letters()

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def merged(text: str) -> list[int]:
        if not text.isascii() or text == "\n":
            text = text.encode().decode("latin-1").translate(letters)
        return [t.id for t in merge(text)]

    def plain(word: str) -> bool:
        return word.isalpha() and word.isascii() or bool(
            _PLAIN(word)) and not any(m in word for m in marks)

    def encode(word: str) -> list[int]:
        if not spaced:
            return merged(word.lower()) if plain(word) else whole(word)
        if word[:1] == _EXACT:
            return merged(word[1:]) if plain(word[1:]) else whole(word[1:])
        if not plain(word) or word == "\n":
            return whole(" " + word)
        return [t.id for t in merge(letters[32] + word)] if word.isascii() else merged(" " + word)

    def parts(word: str) -> list[str]:
        if not spaced:
            return _PARTS(word) if plain(word) else []
        led = word[:1] != _EXACT
        if not plain(word if led else word[1:]) or word[0] == "\n":
            return []
        first, *others = _PARTS(word)
        return [first if led else _EXACT + first, *(_EXACT + p for p in others)]

    def split(text: str) -> list[str]:
        # The tokenizer itself finds the vocabulary's marks in a text.
        if any(m in text for m in marks):
            return [_EXACT + text] if spaced else [text]
        if spaced:
            return _spaced_words(text)
        return [text] if _UNCLEAR.search(text) else text.split()

    return lambda: WordEncoder(split, encode, parts)


def _pieces_encoder(definition: bytes) -> Callable[[], WordEncoder]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)

    def words(text: str) -> list[str]:
        # The model puts a space before each text it gets, so words go in without theirs.
        if text[-1:] in ("", " "):
            return [text]
        return [w[1:] for w in _SPACE_LED_WORDS(" " + text)]

    return lambda: WordEncoder(words, model.encode)


def word_encoder(path: str, definition: bytes) -> WordEncoder:
    """A new encoder of a vocabulary file, whose memory of words ends with it.

    The vocabulary itself is read once per Python worker.
    """
    kept = sys.__dict__.setdefault("_marketlens_vocabularies", {})
    key = hashlib.sha256(definition).digest()
    if key not in kept:
        kept.clear()
        kept[key] = (_pieces_encoder if path.endswith(".model")
                     else _tokenizers_encoder)(definition)
    return kept[key]()


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's content, read once where the job is started.

    Tasks get the content with their code, so executors need no copy.
    """
    with open(path, "rb") as file:
        return file.read()


def small_batches(sizes: list[int], most: int) -> Iterator[slice]:
    """Slices of consecutive items of at most ``most`` together, one item at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def document_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns doc_id and text (null becomes empty)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
