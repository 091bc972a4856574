"""Toxicity scores from boosted trees over dense features.

The features are how densely words of a learned lexicon occur, how often they stand near
a second person, and shares of capitals, punctuation and obfuscated words.  The trees'
output is calibrated by isotonic regression on rows the trees have not seen.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import held_out, stored, table
from campusflow.llm.features import plain_words, text_features

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre vos tú ti tus usted ustedes".split()
)


def learn_lexicon(samples: DataFrame, *, size: int = 200, min_docs: int = 5) -> dict[str, float]:
    """The words that most set toxic documents apart, with their log-odds.

    ``samples`` has ``text`` and ``label``; each word counts once per document.
    """

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(plain_words(t or ""))))

    totals = samples.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    seen = samples.select("label", F.explode(words("text")).alias("word")).filter("word != ''").groupBy("word")
    counts = seen.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (totals["clean"] + 1))
    best = counts.filter(F.col("toxic") >= min_docs).select("word", odds.alias("odds")).filter("odds > 1")
    # A word must be evident as well as telling: rare ones with high odds by chance sort last.
    ranked = best.join(counts, "word").orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "word").limit(size)
    return {r["word"]: r["odds"] for r in ranked.collect()}


def toxicity_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Lexicon hits, their share, weight and nearness to a second person, then the general features."""
    words = plain_words(text) if text else []
    hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6]) for i in hits)
    weight = sum(lexicon[words[i]] for i in hits)
    n = max(1, len(words))
    return [float(len(hits)), len(hits) / n, weight, weight / n, near / n, *text_features(text)]


def _features(text: Column, lexicon: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: toxicity_features(t, lexicon))

    return array_to_vector(of(text))


def _step(part: Column) -> Column:
    """What the samples of a quarter are used for."""
    return F.when(part == 0, "words").when(part == 3, "curve").otherwise("trees")


def score_toxicity(docs: DataFrame, samples: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row of ``docs``, learned from ``samples`` (``text``, ``label`` 0 or 1).

    The score is the chance of label 1.  Null and empty texts are scored by their
    features, all 0.  If the samples lack one of the labels, every score is the share of
    the other.  Words, trees and calibration are learned from separate parts; samples too
    few for every part to have both labels are used for all three.  Repeated rows are
    scored alike; other columns are ignored.
    """
    samples = stored(samples.select("text", F.col("label").cast("double").alias("label")), "toxicity-samples")
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    found = {(r["step"], r["label"]) for r in samples.select(_step(part).alias("step"), "label").distinct().collect()}
    labels = {label for _, label in found}
    if len(labels) < 2:
        return docs.select(id_col, F.lit(max(labels, default=0.0)).alias("score"))
    few = len(found) < 6
    words, trees_from, curve_from = ["true"] * 3 if few else [f"step = '{step}'" for step in ("words", "trees", "curve")]
    samples = samples.withColumn("step", _step(part))
    lexicon = learn_lexicon(samples.filter(words))
    known = stored(samples.select("label", "step", _features(F.col("text"), lexicon).alias("features")), "toxicity-features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, subsamplingRate=1.0 if few else 0.8, seed=7).fit(known.filter(trees_from))
    chance = vector_to_array("probability")[1]
    curve = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(
        trees.transform(known.filter(curve_from)).select("label", chance.alias("chance"))
    )
    scored = trees.transform(docs.select(id_col, _features(F.col(text_col), lexicon).alias("features")))
    return curve.transform(scored.select(id_col, chance.alias("chance"))).select(id_col, "score")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sample_docs: int = 20_000) -> DataFrame:
    """``text, label`` of about ``sample_docs`` labelled documents outside the held-out part."""
    usable = labels.filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    step = max(1, usable.count() // sample_docs)
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document, with the held-out documents marked."""
    docs = table(spark, location, "documents")
    scored = score_toxicity(docs, labelled_texts(docs, table(spark, location, "labels"), "toxic"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
