"""Token ids of texts, as packed 32-bit integers, from a tokenizer file.

Byte-pair encoding treats each word alone, so a worker remembers the ids of
the words it has met and joins them per text. A plain word (Latin letters,
digits, ASCII marks) goes to the tokenizer's model directly; anything else, and
anything that could hold a special token, runs through the whole tokenizer.
"""

from __future__ import annotations

import os
from array import array

import regex

MAX_WORDS = 500_000  # words remembered per worker, some 100 MB
_LONGEST = 64  # longer runs without a blank are not remembered
_PLAIN = regex.compile(r"[!-~\t\n\rÀ-ÖØ-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others are numbered
    upward from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class TokenIds(dict):
    """Maps a run of characters without blanks to its packed ids; remembers them.

    ``encode(text)`` equals the tokenizer's own ids without added special
    tokens. The file must describe a lower-casing byte-level BPE with word-end
    suffixes whose pieces never span a blank.
    """

    #: How such a tokenizer splits a text into pieces before merging bytes.
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces: dict[str, bytes] = {}
        self.letters = _byte_letters()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece if piece.isascii() else "".join(map(self.letters.__getitem__, piece.encode()))
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
            if len(self.pieces) < MAX_WORDS:
                self.pieces[piece] = ids
        return ids

    def __missing__(self, run: str) -> bytes:
        if _PLAIN.fullmatch(run) and "<|" not in run:
            ids = b"".join(map(self._piece, self.PIECES.findall(run.lower())))
        else:
            ids = array("I", self.tokenizer.encode(run, add_special_tokens=False).ids).tobytes()
        if len(self) < MAX_WORDS and len(run) <= _LONGEST:
            self[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed little-endian unsigned 32-bit ids of the text."""
        return b"".join(map(self.__getitem__, text.split(" ")))


_LOADED: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = TokenIds(path)
    return _LOADED[path]


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
