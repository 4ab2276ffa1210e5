"""Predict from a wallet's monthly activity whether it is flagged for wash trading next month."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    lead,
    log1p,
    trunc,
    when,
)

from spyhop.functions.money import total
from spyhop.functions.periods import utc_month
from spyhop.functions.wallets import PAIR_COLUMNS
from spyhop.models.classifier import fit_classifier, report_roc_auc, with_probability
from spyhop.operators.trades import get_trade_date_range, is_buy, explode_trade_legs
from spyhop.operators.wash import explode_group_wallets, wash_groups
from spyhop.scale.lineage import materialize
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input

FEATURES = (
    "buys",
    "sells",
    "thousands_usd",
    "self_trades",
    "wash_groups",
    "wash_trades",
    "two_way_groups",
    "months_flagged",
    "legs_so_far",
)


def build_monthly_wallet_features(trades: DataFrame) -> DataFrame:
    """Build ``features`` per wallet and active month, with next month's ``flagged`` as the label.

    Each month's features use only that month and earlier ones, to avoid data leakage.
    """
    buys, sells = col("buys"), col("sells")
    is_self_trade = col("address").eqNullSafe(col("counterparty"))
    activity = (
        explode_trade_legs(trades)
        .groupBy("address", utc_month().alias("month"))
        .agg(
            count_if(is_buy()).alias("buys"),
            count_if(~is_buy()).alias("sells"),
            (total("amount_usd") / 1000).alias("thousands_usd"),
            count_if(is_buy() & is_self_trade).alias("self_trades"),
        )
    )
    first_sold, second_sold = (
        bool_or(col("seller") == col(wallet_col)) for wallet_col in PAIR_COLUMNS
    )
    wash_stats = (
        explode_group_wallets(wash_groups(trades, two_way=first_sold & second_sold))
        .groupBy("address", "month")
        .agg(
            count("*").alias("wash_groups"),
            F.sum("trade_count").alias("wash_trades"),
            count_if("two_way").alias("two_way_groups"),
        )
    )
    monthly = activity.join(wash_stats, ["address", "month"], "left")
    monthly = monthly.fillna(0, ["wash_groups", "wash_trades", "two_way_groups"])
    wallet_window = Window.partitionBy("address").orderBy("month")
    flagged_month = when(col("wash_groups") > 0, col("month"))
    monthly = monthly.withColumns(
        {
            "months_flagged": count(flagged_month).over(wallet_window),
            "legs_so_far": F.sum(buys + sells).over(wallet_window),
            "flagged": lead(flagged_month)
            .over(wallet_window)
            .eqNullSafe(add_months("month", 1)),
        }
    )
    log_features = monthly.withColumns({name: log1p(name) for name in FEATURES})
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(log_features)
    return assembled.select("address", "month", "features", "flagged")


def wash_risk_model(trades: DataFrame, model_dir: str) -> DataFrame:
    """Score the ``risk`` of each wallet active in the second-to-last month.

    ``flagged`` is the actual outcome in the last month, which is held out from training. The
    model is saved to ``model_dir`` and reloaded for scoring.
    """
    _, last_day = get_trade_date_range(trades)
    scored_month = add_months(trunc(last_day, "month"), -1)
    examples = materialize(build_monthly_wallet_features(trades))
    train_df = examples.filter(col("month") < scored_month)
    fit_classifier(train_df, "flagged", model_dir, penalty=0.002)
    scored = with_probability(
        examples.filter(col("month") == scored_month), "risk", model_dir
    )
    scored = materialize(scored.select("address", "risk", "flagged"))
    report_roc_auc(scored, "risk", "flagged", model_dir)
    return scored


def query_wash_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each wallet active last month is flagged this month."""
    return wash_risk_model(
        read_input(spark, data_dir, "trades"), new_scratch_path(spark, "model")
    )
