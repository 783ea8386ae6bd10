"""Bot-edit classifier: hashed token features and multinomial naive Bayes with Spark ML.

Labels come from the landed bot flag ('true' or 'false' exactly); the flag
itself is never a feature. Features are hashed tokens of the editor name (and
whether it looks like a bot or an address), change type, wiki, namespace,
title namespace prefix, event hour and comment words, all built with JVM
column functions so feature extraction stays inside whole-stage code.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeline.functions.time import epoch_text_to_seconds
from changeline.operators.reports import first_landing_per_event

FEATURE_COLUMNS = ["user", "type", "wiki", "namespace", "title", "comment", "timestamp"]
NUM_FEATURES = 1 << 15


def labelled_events(landed: DataFrame) -> DataFrame:
    """One row per meta_id with a definite bot flag, from its earliest processing day.

    ``label`` is 1 for ``'true'`` and 0 for ``'false'``.
    """
    rows = landed.where(F.col("bot").isin("true", "false"))
    first = first_landing_per_event(rows, [*FEATURE_COLUMNS, "bot", "ts"])
    return first.withColumn("label", (F.col("bot") == F.lit("true")).cast("int")).drop("bot")


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``: the hashed-feature vocabulary of each change."""
    user = F.coalesce(F.col("user"), F.lit(""))
    hour = F.pmod(F.floor(epoch_text_to_seconds("timestamp") / 3600), F.lit(24))
    prefix = F.when(F.col("title").contains(":"), F.substring_index(F.col("title"), ":", 1))
    fixed = F.array(
        F.concat(F.lit("u:"), user),
        F.concat(F.lit("ubot:"), F.lower(user).contains("bot").cast("string")),
        F.concat(F.lit("uaddr:"), user.rlike(r"^[0-9a-fA-F:.]+$").cast("string")),
        F.concat(F.lit("t:"), F.coalesce(F.col("type"), F.lit(""))),
        F.concat(F.lit("w:"), F.coalesce(F.col("wiki"), F.lit(""))),
        F.concat(F.lit("ns:"), F.coalesce(F.col("namespace"), F.lit(""))),
        F.concat(F.lit("tp:"), F.coalesce(prefix, F.lit(""))),
        F.concat(F.lit("h:"), F.coalesce(hour.cast("string"), F.lit(""))),
    )
    words = F.transform(
        F.split(F.lower(F.coalesce(F.col("comment"), F.lit(""))), r"\s+"),
        lambda w: F.concat(F.lit("c:"), w),
    )
    return df.withColumn("tokens", F.array_union(fixed, words))


def bot_pipeline() -> Pipeline:
    """Hashed binary token counts into a multinomial naive Bayes model.

    Training is a single aggregation pass over the labelled events (token
    counts per class), so it costs one scan at any size, where an iterative
    model would read the data once per iteration.
    """
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[tf, nb])


def fit_bot_model(train: DataFrame) -> PipelineModel:
    """Fit the classifier on labelled events."""
    return bot_pipeline().fit(with_tokens(train))


def score_bots(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``p_bot``, the estimated probability that each row is a bot edit."""
    scored = model.transform(with_tokens(rows))
    return scored.withColumn("p_bot", vector_to_array("probability").getItem(1)).drop(
        "tokens", "features", "rawPrediction", "probability", "prediction"
    )
