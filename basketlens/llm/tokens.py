"""Token ids of whole texts, encoded by a tokenizer file with a cache of word encodings."""

from __future__ import annotations

import os
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Words that a Python worker keeps encoded. Frequent words come early, so a full
#: cache stays as it is; the limit bounds memory and never changes a result.
CACHE_WORDS = 700_000
#: Texts where a single space is not always a place at which the tokenizer cuts as well.
_UNSAFE = regex.compile(r"\s\s|\s\Z")
#: White space other than the space and the line break, which few texts have.
_RARE_SPACES = "\t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_DOUBLE_SPACES = ("  ", " \n", "\n ", "\n\n")
#: Words in which letters may belong together with what follows them. In lower case,
#: the capital I with a dot ends in a combining mark.
_JOINED = regex.compile(r"['\p{M}\u0130]")
_PARTS = regex.compile(r" ?\p{L}+|\P{L}+")
#: Latin letters that no normalisation joins or changes in length.
_LATIN = regex.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _has_runs(text: str) -> bool:
    """Whether white space follows white space or ends the text."""
    if any(x in text for x in _DOUBLE_SPACES) or text[-1].isspace():
        return True
    return any(x in text for x in _RARE_SPACES) and bool(_UNSAFE.search(text))


class WordCachedEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer itself would.

    A byte-pair tokenizer that splits text before merging never merges across the
    place before a single space, or between letters and other characters. Texts are
    cut there and each distinct piece is encoded once. Texts with runs of white space
    or with a token added to the vocabulary, such as an end mark, go through the
    tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.letters = _byte_letters()
        lower, upper, spaced = (self._call([x])[0] for x in ("a", "A", " a"))
        self.lower, self.space = lower == upper, lower != spaced

    def _call(self, texts: list[str]) -> list[bytes]:
        ids = self.ids
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [b"".join([ids[i] for i in x.ids]) for x in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        return [self._text(text) if text else b"" for text in texts]

    def _text(self, text: str) -> bytes:
        if _has_runs(text) or any(x in text for x in self.added):
            return self._call([text])[0]
        first, *words = text.split(" ")
        ids = list(map(self.known.get, words))
        at = -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            ids[at] = self._spaced(words[at])
        return self._word(first) + b"".join(ids)

    def _spaced(self, word: str) -> bytes:
        """Ids of a word with a space before it, kept while there's room."""
        found = self.known.get(word)
        if found is None:
            found = self._word(" " + word)
            if len(self.known) < CACHE_WORDS:
                self.known[word] = found
        return found

    def _word(self, piece: str) -> bytes:
        """Ids of a word that may have a space before it."""
        if (piece[1:].isalpha() and piece.isascii() and piece[0] == " ") or _LATIN.fullmatch(piece):
            return self._letters(piece)
        if _JOINED.search(piece):
            return self._call([piece])[0]
        return b"".join(map(self._part, _PARTS.findall(piece)))

    def _part(self, part: str) -> bytes:
        if part[0] == " " and len(part) > 1 and _LATIN.fullmatch(part):
            return self._spaced(part[1:])
        found = self.parts.get(part)
        if found is None:
            found = self._letters(part) if _LATIN.fullmatch(part) else self._call([part])[0]
            if len(self.parts) < CACHE_WORDS // 10:
                self.parts[part] = found
        return found

    def _letters(self, piece: str) -> bytes:
        """Ids of one run of Latin letters, straight from the tokenizer's merge rules."""
        if self.lower:
            piece = piece.lower()
        if not self.space:
            piece = piece.lstrip(" ")
        as_bytes = piece.replace(" ", self.letters[32]) if piece.isascii() else \
            piece.encode().decode("latin-1").translate(self.letters)
        ids = self.ids
        return b"".join([ids[t.id] for t in self.model.tokenize(as_bytes)])


@lru_cache(maxsize=4)
def encoder(path: str) -> WordCachedEncoder:
    """One encoder per Python worker and tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCachedEncoder(path)
