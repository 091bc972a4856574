"""Find secrets in text: known formats, and strings that look random.

Three patterns give the base spans.  Beside them, long unbroken strings are scored
by two character models, one of random strings and one of ordinary identifiers:
each knows how often one character follows another, and the sum of the log-ratios
over a string tells which of the two it comes from.

Everything is a DataFrame expression over one row at a time: no shuffle, and no
Python touches a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z]++(?:[_-][A-Za-z]++)*+(?![A-Za-z0-9+/_=-])"

MIN_VALUE = 8
BLOCK = 256
UNKNOWN = 0.1

#: Characters as the models see them: capitals and digits count as one character each.
ALPHABET = "abcdefghijklmnopqrstuvwxyzA0+/_=-"

_SPANS = "array<struct<start:int, rank:int, kind:string, stop:int, hit:string>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often a function inside ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, pattern: str, kind: str, rank: int, value_group: int = 0, min_value: int = 0) -> Column:
    """All leftmost non-overlapping matches as (start, rank, kind, stop, hit), in code points.

    The text between the matches and the matches themselves take turns, so their
    lengths add up to the positions.  Matches with a value shorter than
    ``min_value`` are dropped after the search.  Growing an array copies it, so the
    matches are placed in blocks of ``BLOCK``, each from where the one before it ends.
    """
    hits, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, value_group))
    rows = F.arrays_zip(hits.alias("hit"), values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast(_SPANS)

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + F.length(row["gap"])
        stop = begin + F.length(row["hit"])
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"), row["hit"].alias("hit")
        )
        kept = F.when(F.length(row["value"]) >= min_value, F.concat(state["found"], F.array(span)))
        return F.struct(stop.alias("at"), kept.otherwise(state["found"]).alias("found"))

    def placed(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("found")), step)["found"]

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, row: n + F.length(row["gap"]) + F.coalesce(F.length(row["hit"]), F.lit(0)))

    def starts(blocks: Column) -> Column:
        return F.aggregate(F.transform(blocks, length), F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))

    def in_blocks(found: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(found), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(found, first, F.lit(BLOCK)))

    def all_placed(blocks: Column) -> Column:
        whole = F.slice(starts(blocks), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, whole, placed))

    return F.when(text.rlike(pattern), _with(_with(rows, in_blocks), all_placed)).otherwise(none)


def base_spans(text: Column) -> Column:
    """Assigned values, access keys and hexadecimal strings, by start."""
    return F.array_sort(
        F.concat(
            _spans(text, ASSIGN, "assign", 0, value_group=2, min_value=MIN_VALUE),
            _spans(text, ACCESS, "access", 1),
            _spans(text, HEX, "hex", 2),
        )
    )


def _characters(token: Column) -> Column:
    return F.translate(token, "BCDEFGHIJKLMNOPQRSTUVWXYZ123456789", "A" * 25 + "0" * 9)


def learn_randomness(samples: DataFrame) -> list[float]:
    """Log-ratio of every pair of characters: above 0 where random strings have it more often.

    ``samples`` has ``token`` and ``is_secret``; null tokens and characters outside
    the alphabet are passed over.  Counts are smoothed by one, and both models leave the
    share ``UNKNOWN`` to any character, since other texts have words that these samples
    lack.  The driver receives one row for each pair of the 33 characters at most.
    """
    pairs = _with(
        _characters(F.col("token")),
        lambda plain: F.transform(F.sequence(F.lit(1), F.length(plain) - 1), lambda i: F.substr(plain, i, F.lit(2))),
    )
    counted = (
        samples.filter(F.length("token") > 1)
        .select("is_secret", F.explode(pairs).alias("pair"))
        .filter(F.col("pair").rlike("^[a-zA0+/_=-]{2}$"))
        .groupBy("pair")
        .agg(F.count_if("is_secret").alias("secret"), F.count_if(~F.col("is_secret")).alias("ordinary"))
    )
    totals = counted.groupBy(F.substring("pair", 1, 1).alias("first")).agg(
        F.sum("secret").alias("secret_all"), F.sum("ordinary").alias("ordinary_all")
    )

    def share(kind: str) -> Column:
        seen = (F.col(kind) + 1) / (F.col(f"{kind}_all") + len(ALPHABET))
        return (1 - UNKNOWN) * seen + UNKNOWN / len(ALPHABET)

    weights = {
        row["pair"]: row["weight"]
        for row in counted.join(totals, F.substring("pair", 1, 1) == F.col("first"))
        .select("pair", F.log(share("secret") / share("ordinary")).alias("weight"))
        .collect()
    }
    return [weights.get(a + b, 0.0) for a in ALPHABET for b in ALPHABET]


def randomness(token: Column, weights: list[float]) -> Column:
    """The log-likelihood ratio of a token, per pair of neighbouring characters."""
    plain, table_ = _characters(token), F.array(*map(F.lit, weights))

    codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.get(table_, a * len(ALPHABET) + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, w: total + w) / F.size(pairs)


def labelled_tokens(docs: DataFrame, *, id_col: str, text_col: str, sample_docs: int = 20_000) -> DataFrame:
    """Samples for ``learn_randomness`` out of running text: ``token, is_secret``.

    Access keys and hexadecimal strings are secrets by their format.  They are few and of
    two alphabets, so each document adds a random string in base 64 and one of letters and
    digits, both made from a hash of its id.  The ordinary samples are the different words,
    each joined to itself or to a number in one of the ways of names in code, files and
    addresses.  About ``sample_docs`` documents are read, chosen by a hash of their id.
    """
    step = max(1, docs.count() // sample_docs)
    text = F.col(text_col)
    chosen = docs.filter(F.pmod(F.xxhash64(id_col), F.lit(step)) == 0)
    secret = F.transform(F.concat(*(_spans(text, p, "", 0) for p in (ACCESS, HEX))), lambda s: s["hit"])
    words = chosen.select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))).alias("word")).distinct()
    mark = F.xxhash64("word")
    number = F.pmod(mark, F.lit(100_000)).cast("string")
    endings = [F.concat(F.lit(sign), "word") for sign in "_-/"] + [F.initcap("word"), F.upper("word"), F.concat(F.lit("_"), number)]
    ending = F.element_at(F.array(*endings), (F.pmod(mark, F.lit(len(endings))) + 1).cast("int"))
    names = words.select(F.concat("word", ending).alias("token"), F.lit(False).alias("is_secret"))
    digest = F.base64(F.unhex(F.sha2(F.col(id_col).cast("string").cast("binary"), 512)))
    made = F.array(F.rtrim(digest, F.lit("=")), F.regexp_replace(digest, "[+/=]", ""))
    return chosen.select(F.explode(F.concat(secret, made)).alias("token"), F.lit(True).alias("is_secret")).unionByName(names)


def secret_spans(text: Column, weights: list[float], *, min_randomness: float = 0.5) -> tuple[Column, Column]:
    """The base spans of a text, and those of other strings that look random."""
    base = base_spans(text)
    return base, F.filter(
        _spans(text, CANDIDATE, "random", 3), lambda s: randomness(s["hit"], weights) > F.lit(min_randomness)
    )


def find_secrets(
    docs: DataFrame, weights: list[float], *, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``doc_id, base, spans`` for every row: arrays of (start, rank, kind, stop, hit) by start.

    ``spans`` holds the base spans and the random-looking strings that touch none of
    them.  A null text counts as empty.  Columns named in ``keep`` come along; others
    are dropped.  Positions count code points from 0, ends exclusive.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base, random = secret_spans(text, weights)
    found = docs.select(F.col(id_col), *(keep or []), base.alias("base"), random.alias("random"))
    apart = F.filter(
        "random",
        lambda r: ~F.exists("base", lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"])),
    )
    return found.withColumn("spans", F.array_sort(F.concat("base", apart))).drop("random")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``spans`` (ordered by start) replaced by ``mask``."""

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, begin, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    )


def _joined(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = table(spark, location, "documents")
    weights = learn_randomness(labelled_tokens(docs, id_col="doc_id", text_col="text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, weights).select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
    )
