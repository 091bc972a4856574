"""Language identification by compression.

A text compresses best against a sample of its own language.  Each language
has a raw-content zstandard dictionary made of labelled text; a document is
compressed against every dictionary, and the language with the smallest output
wins.  A narrow lead over the second language means the text is mixed or too
short to tell, and the document is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from math import exp

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import held_out, table

UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_RESULT = "lang_pred string, score double, accepted boolean"


def _letters(text: str) -> bytes:
    """Lower-case letters with single spaces between words; empty if there is no letter."""
    plain = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return plain.encode() if any(map(str.isalpha, plain)) else b""


def learn_dictionaries(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    samples: int = 64,
    sample_chars: int = 1024,
) -> dict[str, bytes]:
    """One dictionary for every language, the most common first, from a bounded sample of labelled documents.

    At most ``samples`` documents of each language are used, ``sample_chars``
    characters of each.  The documents are picked by a hash of their id, so the choice
    does not depend on the partitioning.  Rows without id, text or language are passed over.
    """
    usable = docs.filter(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("mark"), F.col(text_col).alias("text")
    )
    slots = usable.groupBy("lang", F.pmod("mark", F.lit(samples)).alias("slot")).agg(F.min("mark").alias("mark"), F.count("*").alias("docs"))
    counts = slots.groupBy("lang").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "lang").collect()
    # At most ``samples`` rows for each language.
    picked = usable.join(F.broadcast(slots.select("lang", "mark")), ["lang", "mark"])
    pieces = picked.groupBy("lang", "mark").agg(F.min(F.substring("text", 1, sample_chars)).alias("piece")).orderBy("lang", "mark")
    texts: dict[str, list[bytes]] = {row["lang"]: [] for row in counts}
    for row in pieces.collect():
        if letters := _letters(row["piece"]):
            texts[row["lang"]].append(letters)
    return {lang: b" ".join(parts) for lang, parts in texts.items() if parts}


def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        dict_data=words, level=level, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _groups(texts: Iterable[str | None], chars: int = 4_000_000) -> Iterator[list[str | None]]:
    """Consecutive texts in groups of about ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def _identify(
    texts: list[str | None], dictionaries: dict[str, bytes], level: int, block: int, accept_margin: float
) -> Iterator[tuple[str, float, bool]]:
    """The verdict on each text.  One language at a time is loaded, so there may be any number of them."""
    letters = [_letters(t) if t else b"" for t in texts]
    sizes = []
    for content in dictionaries.values():
        compress = _compressor(content, level).compress
        sizes.append([sum(len(compress(t[i : i + block])) for i in range(0, len(t), block)) for t in letters])
    names = list(dictionaries)
    for number, text in enumerate(letters):
        if not text or not names:
            yield UNDETERMINED, 0.0, False
            continue
        # Stable: equal sizes leave the more common language first.
        (best, lang), *others = sorted(((s[number], n) for s, n in zip(sizes, names, strict=True)), key=lambda pair: pair[0])
        margin = (others[0][0] - best) / others[0][0] if others else 1.0
        score = 1 / (1 + sum(exp(-50 * (size - best) / best) for size, _ in others))
        yield lang, score, margin >= accept_margin


def language_of(
    dictionaries: dict[str, bytes], *, level: int = 5, block: int = 2048, accept_margin: float = 0.005
) -> Callable[[Column], Column]:
    """A column function from text to ``struct<lang_pred, score, accepted>``.

    The whole text counts: it is cut into blocks of ``block`` bytes, because a
    long text would otherwise compress against itself rather than against the
    dictionary.  ``accepted`` is false if the winner's output is less than
    ``accept_margin`` smaller than the runner-up's.  Null texts and texts
    without a letter give ``und``, score 0, not accepted.
    """

    @F.pandas_udf(_RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [row for group in _groups(texts) for row in _identify(group, dictionaries, level, block, accept_margin)]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])

    return identify


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, lang_pred, score, accepted`` for every row; other columns are ignored.

    Rows keep their number and may repeat; an empty table gives an empty result.
    """
    found = language_of(dictionaries)(F.col(text_col))
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, "found.*")


def learn_from_training_part(docs: DataFrame) -> dict[str, bytes]:
    """Dictionaries learned without the held-out quarter of the documents."""
    return learn_dictionaries(docs.filter(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, with the held-out documents marked."""
    docs = table(spark, location, "documents")
    found = identify_languages(docs, learn_from_training_part(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
