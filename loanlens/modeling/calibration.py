"""Probability calibration of ranking scores using isotonic regression on historical outcomes."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.workspace import persisted


def with_calibrated_probability(
    df: DataFrame, train: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Add ``default_probability`` from an isotonic regression of ``label_col`` on ``score_col`` fitted on ``train``.

    Predictions are linearly interpolated between training scores and constant outside their range. They are null if
    the row has no score or ``train`` has none. Rows are pre-aggregated by score so that frequent scores do not become
    hot keys. Spark then pools score ranges in parallel, and the model stores only the remaining boundaries.
    """
    # Adding zero normalizes -0.0 to 0.0, which the boundary search would otherwise treat as distinct values.
    score = (F.col(score_col) + 0.0).alias("level")
    by_score = train.dropna(subset=[score_col, label_col]).groupBy(score)
    with persisted(
        by_score.agg(F.avg(label_col).alias("rate"), F.count("*").alias("rows"))
    ) as rates_df:
        if rates_df.isEmpty():
            return df.withColumn("default_probability", F.lit(None).cast("double"))
        model = IsotonicRegression(
            featuresCol="level", labelCol="rate", weightCol="rows"
        ).fit(rates_df)
    return (
        model.setPredictionCol("default_probability")
        .transform(df.select("*", score))
        .drop("level")
    )
