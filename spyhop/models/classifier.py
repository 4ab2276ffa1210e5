"""Logistic regression shared by the binary classification models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, lit, size

from spyhop.models.quality import MAX_ITERATIONS, report_convergence, report_metrics
from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.sources import files

_NO_MODEL_MARKER = "uninformed"


def fit_classifier(
    train_df: DataFrame, label_col: str, model_dir: str, penalty: float
) -> None:
    """Fit a classifier of boolean ``label_col`` on ``features``; save it to a new ``model_dir``.

    Features are not standardised before regularisation, so they should be roughly unit scale.
    Unless both classes are present, only a marker file is saved and every row is scored 0.5.
    """
    train_df, metrics = materialize_with_metrics(
        materialize,
        train_df.select("features", col(label_col).cast("double").alias("label")),
        outcomes=size(collect_set("label")),
    )
    if metrics["outcomes"] < 2:
        files.touch(train_df.sparkSession, f"{model_dir}/{_NO_MODEL_MARKER}")
        return
    model = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(train_df)
    model.save(f"{model_dir}/regression")
    report_convergence(train_df.sparkSession, model_dir, model.summary.totalIterations)


def with_probability(df: DataFrame, output_col: str, model_dir: str) -> DataFrame:
    """Replace ``features`` with the saved model's positive-class probability in ``output_col``."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    if files.exists(df.sparkSession, f"{model_dir}/{_NO_MODEL_MARKER}"):
        return df.select(*passthrough_cols, lit(0.5).alias(output_col))
    scored = LogisticRegressionModel.load(f"{model_dir}/regression").transform(df)
    return scored.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias(output_col)
    )


def report_roc_auc(
    test_df: DataFrame, score_col: str, label_col: str, model_dir: str
) -> None:
    """Report the ROC AUC and class counts. The AUC is null unless both classes are present."""
    class_counts = {
        "positives": count_if(label_col),
        "negatives": count_if(~col(label_col)),
    }
    auc = None
    if all(test_df.agg(*class_counts.values()).first()):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col
        )
        auc = evaluator.evaluate(
            test_df.withColumn(label_col, col(label_col).cast("double"))
        )
    report_metrics(test_df, model_dir, roc_area=lit(auc), **class_counts)
