"""Token ids of whole texts, as bytes that Spark can carry, hash and write."""

from __future__ import annotations

import os
from array import array
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Distinct words whose ids one worker remembers (about 200 bytes each, so 50 MB).
REMEMBERED_WORDS = 250_000


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    The driver reads the file and ships its text, so executors need no copy.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


#: Marks that such a tokenizer splits, together, from the letter before them.
MARKS = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""
#: Byte-level vocabularies write bytes without a visible character as letters from U+0100 on.
BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


class _Words(dict):
    """Ids by word, filled on demand: those that the tokenizer gives the word by itself."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        #: The merging step alone, where lower-case words of Latin-1 letters need no other; set by the encoder.
        self.model = None

    def __missing__(self, word: str) -> bytes:
        # beyond Latin-1, lower-casing may end a letter with an accent of its own, which joins the marks behind it
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalpha() and stem[-1] < "\u0100":
            ids = self[stem] + self[word[len(stem):]]
        elif self.model and word.isalpha() and max(word) < "\u0100" and word == word.lower() and len(word) < 64:
            ids = array("I", [t.id for t in self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Where the tokenizer ignores case and white space and never joins words across
    spaces, each distinct word is encoded once and looked up afterwards, which gives
    the same ids several times faster.  Texts within Latin-1 are lower-cased first, so
    that fewer words differ; in others the tokenizer lower-cases each word, as that can
    compose letters anew.  Texts that spell out one of the tokenizer's added tokens, be
    it only in lower case, are not taken apart.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)
        encode = lambda s: self.tokenizer.encode(s, add_special_tokens=False).ids
        apart = encode("ab") + encode("c") + encode(",") + encode("d")
        letters = lambda w: w.encode().decode("latin-1").translate(BYTE_LETTERS)
        if all([t.id for t in self.tokenizer.model.tokenize(letters(w))] == encode(w) for w in ("a", "the", "zymurgy", "más", "überfluß", "à", "è", "þí")):
            self.words.model = self.tokenizer.model
        self.by_word = encode("Ab \n C, d") == apart and not encode(" ") and not encode("\n")

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.by_word:
            try:
                text.encode("latin-1")
                plain = text.lower()
            except UnicodeEncodeError:
                plain = text
            if not any(a in text or a in plain for a in self.added):
                return b"".join(map(self.words.__getitem__, plain.replace("\n", " ").split(" ")))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def pieces(ids: bytes, length: int, end_id: int) -> list[bytes]:
    """A document's ids with ``end_id`` behind them, cut into pieces of ``length`` ids; only the last may be shorter."""
    ids += np.uint32(end_id).tobytes()
    return [ids[i:i + 4 * length] for i in range(0, len(ids), 4 * length)]
