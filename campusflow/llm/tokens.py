"""Token ids of whole texts, with every word encoded once.

Byte-pair tokenizers never merge across the space before a word, so the ids of a text
are those of its words in a row.  Remembering the ids of each word saves most of the
encoding.  Texts where white space does not simply separate words are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: A word of Latin letters and what may stand around it; tokenizers take these three parts apart.
_PLAIN = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class _Characters(dict):
    """How the tokenizer's models write each character, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.spell(chr(code))[0][0]
        return spelled


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers, filled in as words turn up."""

    def __init__(self, tokenizer: Tokenizer, before: str, limit: int):
        self.tokenizer, self.before, self.limit = tokenizer, before, limit
        self.merge = tokenizer.model.tokenize
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.fold = str.lower if normal("A") == "a" else str
        self.spelled = _Characters(tokenizer)
        self.line = tokenizer.encode("\n", add_special_tokens=False).ids
        self.lead = tokenizer.pre_tokenizer.pre_tokenize_str(normal(before + "a"))[0][0][:-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if plain := _PLAIN.fullmatch(word):
            # The merges alone give the same ids several times faster.
            line, letters, marks = plain.groups()
            spelled = self.fold(letters).translate(self.spelled)
            ids = self.line[:] if line else []
            ids += [t.id for t in self.merge(spelled if line else self.lead + spelled)]
            if marks:
                ids += [t.id for t in self.merge(marks)]
        else:
            text = word if word[:1] == "\n" else self.before + word
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = self[word] = array("I", ids).tobytes()
        return packed


class TextEncoder:
    """Encodes texts exactly as the tokenizer would, remembering up to ``limit`` words."""

    def __init__(self, vocabulary: str, limit: int = 400_000):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names are ordinary text in a document
        self.first = _Words(self.tokenizer, "", 50_000)
        self.rest = _Words(self.tokenizer, " ", limit)

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        first, *words = text.replace("\n", " \n").split(" ")
        if " ".join(text.split()) != text.replace("\n", " "):
            # Other white space than single spaces and line feeds between words.
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self.first[first] + b"".join(map(self.rest.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


def shared_encoder(spark: SparkSession, path: str):
    """A function for tasks that returns the encoder of the vocabulary at ``path``, built once per worker.

    The file is read here and sent along, so executors need no copy of it.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    return lambda: _encoder(vocabulary.value)
