"""Shared helpers for supervised models: the train/test cutoff and probability prediction."""

import logging
from datetime import datetime

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillworks.sources.workspace import new_workspace_path

log = logging.getLogger(__name__)

# Models are trained on events before this timestamp and evaluated on the rest.
DEFAULT_CUTOFF = datetime(2025, 3, 17)


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    encoder: Transformer,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression to a boolean label and add its probability to ``scoring_df``.

    ``encoder`` builds the ``features`` vector. If the training data does not contain both
    classes, no model is fitted and every row gets the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    log.info(
        "learning %s from %d rows, of which %d are positive",
        output_col,
        num_rows,
        num_positives,
    )
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )
    # Without standardisation, an L2 penalty of 1 / num_rows mainly shrinks rare categories.
    regression = LogisticRegression(
        regParam=1 / num_rows, standardization=False, tol=1e-4, probabilityCol="chances"
    )
    labelled = train_df.withColumn("label", col(label_col).cast("double"))
    # A newly fitted model serialises its training summary, including the SparkSession, into every
    # scoring task, which fails once the session has observed metrics. Saving and reloading the
    # model drops the summary.
    path = new_workspace_path(train_df.sparkSession, f"{output_col}-model")
    regression.fit(encoder.transform(labelled)).save(path)
    scored = LogisticRegressionModel.load(path).transform(encoder.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array("chances")[1].alias(output_col)
    )
