"""Token ids of whole texts by the `tokenizers` library, with repeated words
encoded once per worker.

Both supported vocabularies never join characters across a single space or
line feed that stands between two visible characters, nor letters with the
punctuation after them. Such a text is the concatenation of its words' ids, so
each word is encoded once and remembered as little-endian unsigned 32-bit ids.
Every other text (runs of white space, tabs, special-token strings) is encoded
whole.
"""

from __future__ import annotations

import os
import string

from tokenizers import Tokenizer, pre_tokenizers

from ledgerspark.llm.remembered import forget_rare

#: Composition and lower case of letters before this one don't depend on context.
LATIN_END = "ɐ"
#: Words remembered by one worker before it forgets the rare ones (about 200 bytes each).
REMEMBERED_WORDS = 250_000

_encoders: dict[str, "TextEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def encoder(path: str) -> "TextEncoder":
    """This worker's encoder for the tokenizer file at `path`."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class NotAWord(ValueError):
    """White space or the start of a special token where a word should be."""


class _ByteLetters(dict):
    """Code point to the letters that stand for its UTF-8 bytes in a vocabulary."""

    def __init__(self):
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self._split.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids. As a dictionary it
    remembers the ids of words after a space, and of line feeds with the word
    after them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._letters = self._tokenizer.model, _ByteLetters()
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._lowers = self._whole(" Word") == self._whole("word")  # white space is dropped as well
        self._space = "" if self._lowers else " ".translate(self._letters)
        self._marks: dict[str, bytes] = {}  # runs of punctuation after letters
        edge = len(self._whole("a"))
        self._line_feed = self._whole("a\na")[edge:-edge]

    def _whole(self, text: str) -> bytes:
        return b"".join([self._id_bytes[i] for i in self._tokenizer.encode(text, add_special_tokens=False).ids])

    def _letters_only(self, word: str, after_space: bool) -> bytes:
        """The ids of letters, by the vocabulary's merges."""
        word = word.lower() if self._lowers else word
        word = word if word.isascii() else word.translate(self._letters)
        return b"".join([self._id_bytes[t.id] for t in self._model.tokenize(self._space + word if after_space else word)])

    def __missing__(self, key: str) -> bytes:
        word = key.removeprefix("\n")
        if word.split() != [word] or "<|" in word:
            raise NotAWord(word)
        after_space = not key.startswith("\n")
        base = word.rstrip(string.punctuation)
        if not (base.lower().isalpha() and (base.isascii() or max(base) < LATIN_END)):
            ids = self._whole(" " + word if after_space else word)
        elif marks := word[len(base) :]:
            if marks not in self._marks:
                self._marks[marks] = self._whole(marks)
            return self.setdefault(key, self[key[: -len(marks)]] + self._marks[marks])
        else:
            ids = self._letters_only(base, after_space)
        self[key] = ids = ids if after_space else self._line_feed + ids
        return ids

    def _encoded(self, text: str) -> bytes:
        words = text.replace("\n", " \n").split(" ")
        words[0] = "\n" + words[0]
        try:
            return b"".join(map(self.__getitem__, words))[len(self._line_feed) :]
        except NotAWord:
            return self._whole(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is an empty one."""
        forget_rare(self, REMEMBERED_WORDS)
        return [self._encoded(text) if text else b"" for text in texts]
