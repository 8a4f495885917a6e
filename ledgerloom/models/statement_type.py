"""Classify statement types from row labels, for documents whose crawl position is unreliable."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.holdout import assign_split
from ledgerloom.schemas import DOC_TYPES

# Feature hashing fixes the model size and handles row labels not seen in training.
_HASH_BUCKETS = 1 << 13


def predict_statement_type(raw: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` per non-empty document, using naive Bayes on its row labels."""
    documents = raw.filter(F.size("data") > 0).select(
        "seq",
        "doc_type",
        assign_split(F.col("doc_type").isin(*DOC_TYPES), F.col("seq")).alias("split"),
        F.map_keys("data").alias("labels"),
    )
    is_training = F.col("split") == "train"
    classes = (
        documents.filter(is_training)
        .agg(F.sort_array(F.collect_set("doc_type")))
        .first()[0]
    )
    if not classes:
        return documents.drop("labels").withColumn(
            "predicted_type", F.lit(None).cast("int")
        )

    hashing_tf = HashingTF(
        inputCol="labels", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    features = hashing_tf.transform(documents)
    class_index = F.array_position(F.lit(classes), F.col("doc_type")) - 1
    training = features.filter(is_training).withColumn("label", class_index)
    model = NaiveBayes(smoothing=0.01).fit(training)
    predicted_type = F.get(F.lit(classes), F.col("prediction").cast("int"))
    return model.transform(features).select(
        "seq", "doc_type", "split", predicted_type.alias("predicted_type")
    )
