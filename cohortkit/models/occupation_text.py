"""Classify free-text occupations as military service or not, using the hand-coded lookup."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag
from cohortkit.functions.text import text_key
from cohortkit.models.logistic import with_score
from cohortkit.operators.reshape import append

# Word unigrams, word bigrams (to distinguish "salvation army" from "army cook") and character
# 4-grams (for robustness to typos).
TERM_PATTERNS = (
    r"(\p{L}+)",
    r"(?<!\p{L})(?=(\p{L}++\P{L}++\p{L}+))",
    r"(?s)(?=(.{4}))",
)
N_FEATURES = 2**16
PENALTY = 0.01

HOLDOUT_MODULUS = 5


def _featurize(texts: DataFrame) -> DataFrame:
    padded = F.concat(F.lit(" "), "text_key", F.lit(" "))
    terms = F.concat(
        *(F.regexp_extract_all(padded, F.lit(pattern)) for pattern in TERM_PATTERNS)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(texts.withColumn("terms", terms))


def classify(mentions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Score every distinct occupation text, labelled or not.

    A fifth of the labelled texts, selected by a checksum of the text, is held out as ``test``.
    """
    label = F.when(F.col("service_related").isin(0, 1), F.col("service_related"))
    labelled = lookup.select(
        text_key("occ_text_raw").alias("text_key"), label.alias("label")
    )
    split = (
        F.when(F.isnull("label"), "uncoded")
        .when(F.crc32("text_key") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )

    def featurize_distinct_texts(df: DataFrame) -> DataFrame:
        grouped = df.filter(F.col("text_key") != "").groupBy("text_key")
        return _featurize(
            grouped.agg(F.max("label").alias("label")).withColumn("data_split", split)
        )

    # The training set comes from the lookup only, so training never scans the large tables.
    training = featurize_distinct_texts(labelled).filter(F.col("data_split") == "train")
    scored = with_score(
        featurize_distinct_texts(append(labelled, mentions)),
        training.withColumn("weight", F.lit(1)),
        PENALTY,
    )
    return scored.select(
        "text_key",
        "label",
        "data_split",
        "score",
        flag(F.col("score") >= 0.5).alias("predicted"),
    )
