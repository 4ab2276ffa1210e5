"""K-means segmentation of wallets by trade count, volume and number of collections traded."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count_distinct, count_if, lit, log1p

from spyhop.functions.money import total
from spyhop.models.quality import MAX_ITERATIONS, report_convergence
from spyhop.operators.trades import is_buy, explode_trade_legs
from spyhop.scale.lineage import materialize
from spyhop.schemas import CONTRACT
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input

NUM_SEGMENTS = 8
FEATURE_COLUMNS = ("buys", "sells", "bought_usd", "sold_usd", "collections")


def compute_wallet_features(trades: DataFrame) -> DataFrame:
    """Compute the five clustering features for each wallet."""
    aggs = {
        "buys": count_if(is_buy()),
        "sells": count_if(~is_buy()),
        "bought_usd": total("amount_usd", where=is_buy()),
        "sold_usd": total("amount_usd", where=~is_buy()),
        "collections": count_distinct(CONTRACT),
    }
    return (
        explode_trade_legs(trades)
        .groupBy("address")
        .agg(*[aggs[name].alias(name) for name in FEATURE_COLUMNS])
    )


def _with_log_features(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "logs", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )


def fit_segment_model(
    features: DataFrame, model_dir: str, num_segments: int = NUM_SEGMENTS
) -> None:
    """Fit a scaler and k-means pipeline on ``features`` and save it to a new ``model_dir``."""
    scaler = StandardScaler(inputCol="logs", outputCol="point", withMean=True)
    # The default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        tol=0.01,
        seed=1,
        solver="row",
    )
    model = Pipeline(stages=[scaler, kmeans.setMaxIter(MAX_ITERATIONS)]).fit(
        _with_log_features(features)
    )
    model.save(model_dir)
    report_convergence(
        features.sparkSession, model_dir, model.stages[-1].summary.numIter
    )


def assign_segments(features: DataFrame, model_dir: str) -> DataFrame:
    """Add each wallet's ``segment`` from the saved model, even for wallets unseen in training."""
    predictions = PipelineModel.load(model_dir).transform(_with_log_features(features))
    return predictions.select(*features.columns, "segment")


def wallet_segments(trades: DataFrame, model_dir: str) -> DataFrame:
    """Fit the model on all wallets and return each wallet's features and segment."""
    features = materialize(compute_wallet_features(trades))
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    fit_segment_model(features, model_dir)
    return assign_segments(features, model_dir)


def query_wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every wallet to one of eight trader segments."""
    return wallet_segments(
        read_input(spark, data_dir, "trades"), new_scratch_path(spark, "model")
    )
