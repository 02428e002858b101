"""Spam classifier trained on the junk and ham training sets.

Features come from the store with Spark joins: the subject's words
(hashed term frequencies weighted by IDF), whether an ``X-Spam`` or
``X-Spam-Flag`` header says yes, and the log of the message size.  The
model is an MLlib logistic regression, trained in parallel; messages are
split into training and held-out sets by a hash of their key, so the split
does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.operators.folders import message_tag
from mailspark.operators.retention import spam_header_routing
from mailspark.session import materialize
from mailspark.sources.mailstore import TAG_SUBJECT, Store

HASHED_FEATURES = 1 << 16


def training_frame(store: Store, headers: DataFrame, spam: DataFrame, ham: DataFrame) -> DataFrame:
    """Labeled messages (1 spam, 0 ham) with their text, header verdict and size."""
    labeled = spam.select("mailbox", "message_id", F.lit(1.0).alias("label")).unionByName(
        ham.select("mailbox", "message_id", F.lit(0.0).alias("label"))
    ).groupBy("mailbox", "message_id").agg(F.max("label").alias("label"))
    subj = message_tag(store, TAG_SUBJECT, "propval_str", "subject")
    verdict = spam_header_routing(store.messages, headers).select("mailbox", "message_id", "spam")
    m = store.messages.select("mailbox", "message_id", "message_size")
    return (
        labeled.join(m, ["mailbox", "message_id"])
        .join(subj, ["mailbox", "message_id"], "left")
        .join(verdict, ["mailbox", "message_id"], "left")
        .select(
            "mailbox", "message_id", "label",
            F.coalesce(F.col("subject"), F.lit("")).alias("text"),
            F.coalesce(F.col("spam"), F.lit(False)).cast("double").alias("header_yes"),
            F.log1p(F.coalesce(F.col("message_size"), F.lit(0)).cast("double")).alias("log_size"),
        )
    )


def split(frame: DataFrame, test_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64("mailbox", "message_id"), F.lit(100))
    return frame.where(bucket >= test_percent), frame.where(bucket < test_percent)


def spam_pipeline() -> Pipeline:
    # The weights make both classes count alike, however rare one is.
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASHED_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1),
        VectorAssembler(inputCols=["tfidf", "header_yes", "log_size"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])


def train_spam_model(frame: DataFrame, test_percent: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; return the model and held-out predictions."""
    # The optimizer iterates over the training rows many times: compute them once.
    frame = materialize(frame, "spam-training")
    train, test = split(frame, test_percent)
    spam = train.agg(F.avg("label")).first()[0] or 0.5
    weight = F.when(F.col("label") == 1, 0.5 / max(spam, 1e-9)).otherwise(0.5 / max(1 - spam, 1e-9))
    model = spam_pipeline().fit(train.withColumn("weight", weight))
    pred = model.transform(test).select(
        "mailbox", "message_id", "label", "prediction",
        vector_to_array("probability")[1].alias("spam_probability"),
    )
    return model, pred
