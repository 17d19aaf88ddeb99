"""Compute and report model metrics on holdout data."""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from shelfwatch.sources.files import HadoopPath

log = logging.getLogger(__name__)


def evaluate_auc(predictions: DataFrame, label_col: str) -> dict:
    """Return label counts and the ROC AUC of ``score``, which is None unless both classes occur."""
    labeled = predictions.filter(col(label_col).isNotNull()).select(
        "score", col(label_col).cast("double").alias("label")
    )
    row_count, positive_count = labeled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return {
        "rows": row_count,
        "positives": positive_count,
        "auc": evaluator.evaluate(labeled) if 0 < positive_count < row_count else None,
    }


def report_metrics(
    spark: SparkSession, report_dir: str, model_name: str, metrics: dict
) -> None:
    """Log the metrics and write them to ``<report_dir>/<model_name>.json``."""
    log.info("Quality of %s: %s", model_name, metrics)
    HadoopPath(spark, f"{report_dir}/{model_name}.json").write_text(
        json.dumps(metrics, indent=2)
    )
