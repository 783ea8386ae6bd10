"""Bot-edit classifier job: train on early days, save the model, score later days."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.operators.classifier import fit_bot_model, labelled_events, score_bots
from changeline.session import scratch_path
from changeline.sources.tables import read_table

# Processing days used for training, and the later days scored.
TRAIN_DAYS = ("20260301", "20260305")
TEST_DAYS = ("20260306", "20260307")


def train_bot_model(landed: DataFrame, model_path: str, first_day: str, last_day: str) -> PipelineModel:
    """Fit on labelled events of days ``first_day``..``last_day`` and save the model."""
    events = labelled_events(landed.where(F.col("ts") <= last_day))
    train = events.where(F.col("ts").between(first_day, last_day))
    model = fit_bot_model(train)
    model.write().overwrite().save(model_path)
    return model


def score_days(spark: SparkSession, landed: DataFrame, model_path: str, days: tuple[str, ...]) -> DataFrame:
    """Score labelled events of ``days`` with the saved model; no training happens here.

    An event belongs to the first day with a labelled row of it, so none that
    earlier days have trained on is scored.
    """
    events = labelled_events(landed.where(F.col("ts") <= max(days)))
    rows = events.where(F.col("ts").isin(*days))
    model = PipelineModel.load(model_path)
    scored = score_bots(model, rows)
    return scored.select("meta_id", "ts", F.col("label").cast("int").alias("label"), F.col("p_bot").cast("double"))


def bot_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 20260301-20260305, save the model, and score 20260306-20260307."""
    landed = read_table(spark, tables_dir, "landed_changes")
    path = scratch_path(spark, "bot-model")
    train_bot_model(landed, path, *TRAIN_DAYS)
    return score_days(spark, landed, path, TEST_DAYS)
