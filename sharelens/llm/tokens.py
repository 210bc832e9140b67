"""Token ids of whole texts with a byte-level BPE vocabulary.

Encoding is the dearest step of every job on tokens, and a corpus repeats its
words. A word that follows one space is encoded alike wherever it stands, so
each worker process keeps the ids of words it has met. New words are split into
pieces as the tokenizer would, and only pieces not met before reach its model.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable
from string import punctuation

import regex

END_ID = 2
# Words that a worker process keeps: some 200 bytes each. Longer ones hardly come again.
KEPT_WORDS = 700_000
KEPT_CHARS = 60

# Next to other white space the split into words depends on the neighbours, so
# such texts are encoded as a whole.
_SPACE_RUNS = ("\0", "  ", "\n\n", " \n", "\n ", *"\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e", *map(chr, range(0x2000, 0x200C)),
               *"\u2028\u2029\u202f\u205f\u3000")
# The pieces of a text that byte-level tokenizers encode one by one.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Behind these scripts (Latin, Greek, Cyrillic) what counts as a letter may depend on the library's version of Unicode.
_SETTLED = "\u0500"

# A byte-level vocabulary writes printable bytes as themselves and the others, in order, as the characters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + k) for k, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str] | None:
    """The words of a text, each with the space before it, and its line ends; None if they can't be encoded one by one."""
    if any(run in text for run in _SPACE_RUNS):
        return None
    # A mark before each space and around each line end, then one split.
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class Kept(dict):
    """What ``compute`` gives for a word; it is kept for a bounded number of words."""

    def __init__(self, compute: Callable[[str], object], most: int = KEPT_WORDS):
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, word: str):
        found = self._compute(word)
        if len(word) <= KEPT_CHARS and len(self) < self._most:
            self[word] = found
        return found


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without adding tokens.

    The strings of special tokens inside a text become these tokens, unless
    ``special_tokens`` is false: then they are text like any other.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special_tokens
        self._model = self._tokenizer.model
        parts = json.loads(self._tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self._by_pieces = (not parts["normalizer"] and parts["model"]["type"] == "BPE" and split.get("type") == "ByteLevel"
                           and split["use_regex"] and not split["add_prefix_space"])
        whole = [token["content"] for token in parts["added_tokens"] if special_tokens or not token["special"]]
        self._holds_token = re.compile("|".join(map(re.escape, whole)) or "(?!)").search
        self._words = Kept(self.word_ids)
        self._words[""] = b""

    def vocabulary(self) -> list[str]:
        """All tokens by id, as the vocabulary writes them."""
        return [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]

    def word_ids(self, word: str) -> bytes:
        """The ids of one of ``split_words``, or of a text without tokens in it."""
        if not self._by_pieces or not word.isascii() and max(word) >= _SETTLED:
            return self.whole_ids(word)
        # Letters behind at most one space are a single piece, and so are the marks that may end them.
        letters = word.rstrip(punctuation)
        if letters.isalpha() or letters[:1] == " " and letters[1:].isalpha():
            pieces = [word] if len(letters) == len(word) else [letters, word[len(letters):]]
        else:
            pieces = _PIECES.findall(word)
        if len(pieces) > 1:
            return b"".join(map(self._words.__getitem__, pieces))
        written = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()

    def whole_ids(self, text: str) -> bytes:
        """The ids of one text as the tokenizer itself gives them."""
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text is encoded like an empty one."""
        find, found = self._words.__getitem__, []
        for text in texts:
            if not text:
                found.append(b"")
            elif not self._by_pieces or self._holds_token(text):
                found.append(self.whole_ids(text))
            else:
                found.append(b"".join(map(find, split_words(text) or [text])))
        return found


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, special_tokens: bool = True) -> TextEncoder:
    """One encoder per vocabulary and worker process."""
    return TextEncoder(path, special_tokens)


def encode_in_parts(encoder: TextEncoder, texts: list[str | None], part_chars: int = 500_000):
    """Yield (first position, ids of each text) for runs of texts of about ``part_chars``."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= part_chars:
            yield start, encoder.encode(texts[start:at + 1])
            start, size = at + 1, 0
    if start < len(texts):
        yield start, encoder.encode(texts[start:])
