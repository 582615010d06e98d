"""Token ids of public vocabularies, fast enough for whole corpora.

Both encoders give the ids that the ``tokenizers`` library gives for the matching JSON
file without special tokens; the strings of special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import json
import unicodedata
from array import array
from functools import lru_cache

import regex
import tiktoken

BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


@lru_cache(maxsize=4)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level encoder of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encoder for a BPE vocabulary in which a word's last piece ends in ``</w>``.

    The end of a word is written as a zero byte, which makes the vocabulary one of plain
    bytes. Most words of a corpus are repeats: their ids are kept, for ``remembered`` words
    at a time, which bounds the memory of a task.
    """

    END = "\0"

    def __init__(self, path: str, remembered: int = 400_000):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters, ranks = _byte_letters(), {}
        for token, number in vocabulary.items():
            ended = token.endswith("</w>") and token != "</w>"
            token = token[:-4] if ended else token
            if all(c in letters for c in token):
                ranks.setdefault(bytes(letters[c] for c in token) + b"\0" * ended, number)
        self._encoding = tiktoken.Encoding(path, pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._remembered = remembered
        self._path = path

    @lru_cache(maxsize=1)
    def _plain(self):
        from tokenizers import Tokenizer

        plain = Tokenizer.from_file(self._path)
        plain.encode_special_tokens = True
        return plain

    def _word(self, word: str) -> bytes:
        if word[-1] in ",." and word[:-1].isalpha():  # most new words are known ones before a comma or full stop
            found = (self._known.get(word[:-1]) or self._word(word[:-1])) + (self._known.get(word[-1]) or self._word(word[-1]))
        elif self.END in word:  # a real zero byte would look like an end
            found = array("H", self._plain().encode(word, add_special_tokens=False).ids).tobytes()
        else:
            pieces = (word,) if word.isalpha() else WORD_PATTERN.findall(word)
            found = array("H", self._encoding.encode_ordinary("".join(x + self.END for x in pieces))).tobytes()
        if len(self._known) >= self._remembered:
            self._known.clear()
        self._known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 16-bit numbers."""
        known, other = self._known, self._word
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join([known.get(word) or other(word) for word in text.split(" ") if word])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
