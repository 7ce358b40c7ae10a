"""Prepare a folder's documents for training: filter, deduplicate, redact, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns the documents that
the next one works on; the last returns the token ids.  ``run`` applies them to the folder's documents
and writes the result of each stage to the session's shared folder before the next one starts, so a lost
executor costs at most the stage at work.  A stage's result is removed once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.jaccard_join import drop_near_duplicates
from featurelake.llm.mixing import mixed_documents
from featurelake.llm.private_data import redact_private_data
from featurelake.llm.sentencepiece_codec import encode_documents, model_bytes
from featurelake.llm.text_quality import fit_quality, quality_score
from featurelake.sources.stored import Stored
from featurelake.sources.tables import read_table

LEAST_QUALITY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, does not reject."""
    score = quality_score(fit_quality(docs, read_table(spark, folder, "labels")))
    return docs.where(score(F.col("text")) >= LEAST_QUALITY)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_private_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and the text that they stand for."""
    return encode_documents(docs, model_bytes())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_class),
    ("private_data", redact),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES[:-1]:
        written = Stored(stage(spark, docs, folder), f"pipeline-{name}")
        if before:
            before.drop()
        docs, before = written.rows, written
    return STAGES[-1][1](spark, docs, folder)
