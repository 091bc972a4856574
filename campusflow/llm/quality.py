"""Document quality by hierarchical empirical Bayes.

A classifier judges each document by its text.  What it finds on a site, and on each
path of the site, is evidence about the rest of that site: a path's share of good
documents is shrunk towards its site's, and the site's towards that of the corpus, the
more so the fewer documents there are.  The document's own odds are then shifted by how
its path differs from the corpus.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import stored, table
from campusflow.llm.features import text_features
from campusflow.llm.toxicity import labelled_texts


def _features(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    return of(text)


def _odds(chance: Column) -> Column:
    safe = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), chance))
    return F.log(safe / (1 - safe))


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior is worth: large if groups differ no more than chance allows."""
    size, share = F.col("docs"), F.col("good") / F.col("docs")
    row = groups.filter("docs > 1").agg(
        F.avg((share - mean) ** 2).alias("spread"), F.avg(mean * (1 - mean) / size).alias("noise"), F.avg(mean * (1 - mean)).alias("single")
    ).first()
    if row["spread"] is None:
        return 10.0
    return min(1e4, max(1.0, row["single"] / max(row["spread"] - row["noise"], 1e-6)))


def score_quality(
    docs: DataFrame, samples: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "host", path_col: str = "path"
) -> DataFrame:
    """``doc_id, evidence, path_share, score, keep`` for every row of ``docs``.

    ``evidence`` is the chance that the text alone gives, ``path_share`` the shrunken
    share of good documents on its path, ``score`` both together; ``keep`` holds from
    0.5 on.  Null hosts and paths are groups of their own; null and empty texts are
    judged by features that are all 0.  Without samples of both labels the evidence is 0.5.
    """
    samples = stored(samples.select(array_to_vector(_features("text")).alias("features"), F.col("label").cast("double").alias("label")), "quality-samples")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"), _features(text_col).alias("features")
    )
    if samples.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(samples)
        texts = model.transform(texts.withColumn("features", array_to_vector("features"))).withColumn("evidence", vector_to_array("probability")[1])
    else:
        texts = texts.withColumn("evidence", F.lit(0.5))
    judged = stored(texts.select("doc_id", "host", "path", "evidence"), "quality-evidence")
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("docs"), F.sum("evidence").alias("good")), "quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("docs").alias("docs"), F.sum("good").alias("good"))
    overall = F.lit(hosts.agg(F.sum("good") / F.sum("docs")).first()[0] or 0.5)
    worth = _strength(hosts, overall)
    hosts = hosts.select(F.col("host").alias("site"), ((F.col("good") + worth * overall) / (F.col("docs") + worth)).alias("host_share"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    worth = _strength(paths, F.col("host_share"))
    shares = paths.select(
        F.col("host").alias("h"), F.col("path").alias("p"), ((F.col("good") + worth * F.col("host_share")) / (F.col("docs") + worth)).alias("path_share")
    )
    joined = judged.join(shares, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    score = 1 / (1 + F.exp(-(_odds(F.col("evidence")) + _odds(F.col("path_share")) - _odds(overall))))
    return joined.select("doc_id", "evidence", "path_share", score.alias("score"), (score >= 0.5).alias("keep"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality of every document; the source is its site and the language section its path."""
    docs = table(spark, location, "documents")
    samples = labelled_texts(docs, table(spark, location, "labels"), "quality")
    return score_quality(docs, samples, host_col="source", path_col="lang")
