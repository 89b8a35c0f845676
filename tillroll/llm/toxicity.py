"""Score documents for toxicity with a factorization machine over hashed terms.

The machine learns a weight per term and, through short factor vectors, one per pair of
terms, so that an insult can weigh more beside another word than alone. Only terms that are
associated with the label take part, which keeps the rare words of a document from being
learned by heart. The model is small and fitted on a bounded sample of labelled rows; every
document is scored on its whole text, without shuffling texts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.text import words

#: What parts terms: anything but letters and digits.
GAPS = r"[^\p{L}\p{N}]+"


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all, by checksum. Without an id it always is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def _with_terms(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("_row"), "doc_id", F.array_distinct(words(F.lower("text"), GAPS)).alias("_terms")
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 20_000,
    buckets: int = 1 << 16,
    false_terms: float = 0.05,
    factors: int = 4,
    iterations: int = 40,
) -> Transformer | None:
    """A model from the labelled rows (doc_id, toxic 0 or 1) that are not held out.

    At most ``sample`` labels are used, a random choice that does not change between runs.
    ``false_terms`` bounds the probability that any chosen term is associated with the label
    by chance only. None when the labels give nothing to learn.
    """
    learned = (
        labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample)
    )
    # The sample has a fixed bound, so it may go to every task.
    rows = _with_terms(docs).join(F.broadcast(learned), "doc_id").select("_terms", "_toxic")
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="_terms", outputCol="_hashed")
    rows = hashing.transform(stored(rows)).persist()
    if rows.select("_toxic").distinct().count() < 2:
        return None
    selector = UnivariateFeatureSelector(featuresCol="_hashed", outputCol="_chosen", labelCol="_toxic", selectionMode="fwe")
    selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(false_terms)
    chosen = selector.fit(rows)
    if not chosen.selectedFeatures:
        return None
    machine = FMClassifier(
        featuresCol="_chosen",
        labelCol="_toxic",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_predicted",
        factorSize=factors,
        maxIter=iterations,
        stepSize=0.1,
        regParam=1e-3,
        seed=1,
    )
    terms = chosen.transform(rows).select("_chosen", "_toxic").persist()
    model = PipelineModel([hashing, chosen, machine.fit(terms)])
    terms.unpersist()
    rows.unpersist()
    return model


def score(docs: DataFrame, model: Transformer | None) -> DataFrame:
    """``docs`` with toxicity, from 0 to 1. A null or empty text is scored as a text without terms.

    Without a model every document scores 0. An own column named toxicity is replaced.
    """
    docs = docs.drop("toxicity")
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    return model.transform(_with_terms(docs)).select(
        "_row.*", F.element_at(vector_to_array("_probability"), 2).alias("toxicity")
    )
