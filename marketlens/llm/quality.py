"""Quality scores of texts from a factorisation machine.

Inputs are the hashed words of the whole text, statistics of its structure
(letters, capitals, digits, symbols, repeated words, lines) and its length. The
machine weighs each input and, by low-rank factors, each pair of them; the sum
over pairs is a difference of squared sums, so a text is scored in time linear
in its words.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import keeping_columns, staged, whole_text

STATISTICS = ("capitals", "digits", "symbols", "distinct", "word_length", "lines", "size")


def with_features(docs: DataFrame, hashes: int) -> DataFrame:
    """``docs`` with ``_features``: normalised word counts and statistics from 0 to 1."""
    text = whole_text()
    share = lambda kind: F.length(F.regexp_replace(text, f"[^{kind}]+", "")) / F.greatest(F.length(text), F.lit(1))
    words = F.greatest(F.size("_words"), F.lit(1))
    ready = docs.withColumn("_words", F.split(F.lower(F.trim(text)), r"\s+")).withColumns({
        "_capitals": share(r"\p{Lu}"),
        "_digits": share("0-9"),
        "_symbols": share(r"!-/:-@\[-`{-~"),
        "_distinct": F.size(F.array_distinct("_words")) / words,
        "_word_length": F.least(F.length(text) / words / 20, F.lit(1.0)),
        "_lines": F.least((F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))) / words, F.lit(1.0)),
        "_size": F.log1p(F.length(text)) / 20,
    })
    stages = PipelineModel([
        HashingTF(numFeatures=hashes, inputCol="_words", outputCol="_counts"),
        Normalizer(inputCol="_counts", outputCol="_shares"),
        VectorAssembler(inputCols=["_shares", *(f"_{s}" for s in STATISTICS)], outputCol="_features"),
    ])
    return stages.transform(ready).drop("_words", "_counts", "_shares", *(f"_{s}" for s in STATISTICS))


def fit(
    docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, hashes: int = 2048,
    factors: int = 4, steps: int = 60, seed: int = 0,
) -> FMClassificationModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Uses at most ``most_rows`` labelled documents, drawn by a hash of their id;
    labels that are null or without a document are left out. The ids are
    broadcast, which that bound keeps small.
    """
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_label")
    )
    drawn = known.orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
    rows = staged(with_features(rows, hashes).select("_features", "_label"), "quality-features").cache()
    learner = FMClassifier(
        featuresCol="_features", labelCol="_label", factorSize=factors, maxIter=steps,
        stepSize=0.1, regParam=1e-4, seed=seed,
    )
    try:
        return learner.fit(rows)
    finally:
        rows.unpersist()


@keeping_columns("text", new=("score", "predicted"))
def with_scores(docs: DataFrame, model: FMClassificationModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Only the text is an input. Null and empty texts are scored as empty ones.
    Input columns named like the new ones give way.
    """
    hashes = model.numFeatures - len(STATISTICS)
    model = model.copy().setFeaturesCol("_features").setProbabilityCol("_p").setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(with_features(docs, hashes))
    return (
        scored.withColumn("score", vector_to_array("_p")[1])
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        .drop("_features", "_p")
    )
