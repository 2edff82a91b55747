"""Streaming inference with pretrained models."""

from pyspark.sql import DataFrame

from barloom.models.logistic import score_logistic
from barloom.operators.series import DAILY
from barloom.streaming.live_table import LiveTable


def live_predictions(
    features: DataFrame, models: DataFrame, state_dir: str
) -> LiveTable:
    """Score each feature row with its ticker's model. ``probability`` and ``prediction`` are NULL if it has none.

    The join is stateless, and Spark's file sink appends every row exactly once.
    """
    path = f"{state_dir}/predictions"
    predictions_df = score_logistic(features, models).select(
        *DAILY.row_key, "probability", "prediction"
    )
    writer = predictions_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{state_dir}/checkpoint"
    )
    return LiveTable(
        writer,
        lambda: models.sparkSession.read.schema(predictions_df.schema).parquet(path),
    )
