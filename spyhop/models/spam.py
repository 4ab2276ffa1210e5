"""Spam classifier trained on the provider's labels, used to score unlabelled collections."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    log10,
    lower,
    regexp_extract_all,
    substring,
    when,
    zeroifnull,
)

from spyhop.functions.parsing import get_json_field
from spyhop.models.classifier import fit_classifier, report_roc_auc, with_probability
from spyhop.operators.holdings import get_identified_holdings
from spyhop.scale.lineage import materialize
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input

LINK_COLUMNS = ("opensea_slug", "external_url", "twitter_username", "discord_url")
NUM_HASH_FEATURES = 4096
# A contract whose address ends in one of these is held out for testing.
TEST_SPLIT_SUFFIXES = ("0", "1", "2", "3")


def build_collection_features(history: DataFrame) -> DataFrame:
    """Build each contract's ``features`` and ``label``, which is true if any row is marked spam."""
    floor_price = when(col("floor_price") > 0, col("floor_price"))
    numeric_features = {
        **{f"has_{link}": count(link) / count("*") for link in LINK_COLUMNS},
        "has_floor": count(floor_price) / count("*"),
        "floor_digits": zeroifnull(avg(log10(1 + floor_price))),
    }
    words = regexp_extract_all(lower(F.max("collection_name")), lit(r"\p{L}+"), 0)
    token_type = concat_ws(
        ":", lit("type"), F.max(get_json_field("contract", "tokenType"))
    )
    contracts = (
        get_identified_holdings(history)
        .groupBy("contract_address")
        .agg(
            F.max("is_spam").alias("label"),
            array_append(coalesce(words, array()), token_type).alias("words"),
            *[feature.alias(name) for name, feature in numeric_features.items()],
        )
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=NUM_HASH_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "hashed"], outputCol="features"
    )
    assembled = assembler.transform(hashing_tf.transform(contracts))
    return assembled.select("contract_address", "label", "features")


def spam_collection_model(history: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the ``train`` split, then reload the model to add each contract's ``spam_score``."""
    split = (
        when(isnull("label"), "unlabelled")
        .when(substring("contract_address", -1, 1).isin(*TEST_SPLIT_SUFFIXES), "test")
        .otherwise("train")
    )
    contracts = materialize(
        build_collection_features(history).withColumn("split", split)
    )
    fit_classifier(
        contracts.filter(col("split") == "train"), "label", model_dir, penalty=0.01
    )
    scored = materialize(with_probability(contracts, "spam_score", model_dir))
    report_roc_auc(
        scored.filter(col("split") == "test"), "spam_score", "label", model_dir
    )
    return scored


def query_spam_collection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted spam probability of each held collection."""
    history = read_input(spark, data_dir, "holding_history")
    return spam_collection_model(history, new_scratch_path(spark, "model"))
