"""Impute missing values and detect inconsistencies with MLlib models on hashed tokens.

Each job holds out the rows whose key is in the standard sample, trains on the remaining labelled
rows, saves its model, and predicts for the holdout and unlabelled rows. Tokens are hashed to
``num_features`` features, and regressions use L2 regularisation with strength ``l2_penalty``.
"""

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.sampling import in_sample
from shelfwise.functions.text import combine_text, tokenize_text
from shelfwise.models import UNBOUNDED_MAX_ITER
from shelfwise.models.biases import MAX_STARS, MIN_STARS, within_stars
from shelfwise.operators.reports import lowest_price
from shelfwise.scratch import checkpointed

NUM_HASH_FEATURES = 2**16
L2_PENALTY = 3.0


def _build_hashing_tf(num_features: int, output_col: str = "features") -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol=output_col, numFeatures=num_features, binary=True
    )


def _build_ridge_regression(l2_penalty: float, row_count: int) -> LinearRegression:
    """Build a ridge regression whose effective penalty is ``l2_penalty`` at any row count."""
    return LinearRegression(
        labelCol="target",
        regParam=l2_penalty / row_count,
        standardization=False,
        tol=1e-3,
    ).setMaxIter(UNBOUNDED_MAX_ITER)


def _fit_and_save(
    stages: list[Estimator | Transformer], train_df: DataFrame, model_path: str
) -> Transformer:
    model = Pipeline(stages=stages).fit(train_df)
    model.write().overwrite().save(model_path)
    return model


def _aggregate_and_split_items(
    items: DataFrame, tokens: Column, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Aggregate listing tokens to one row per item, then split into training and scoring sets."""
    aggregated = checkpointed(
        items.filter(F.col("parent_asin").isNotNull())
        .withColumn("token", F.explode_outer(F.array_distinct(tokens)))
        .groupBy("parent_asin")
        .agg(label.alias("label"), F.collect_set("token").alias("tokens"))
        .withColumn("trains", F.col("label").isNotNull() & ~in_sample("parent_asin"))
    )
    return aggregated.filter("trains"), aggregated.filter("NOT trains")


def predict_main_category(
    items: DataFrame, model_path: str, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Predict an item's main category from title, features and description using naive Bayes."""
    tokens = tokenize_text(combine_text("title", "features", "description"))
    label = F.min(F.nullif("main_category", F.lit("")))
    train_df, scoring_df = _aggregate_and_split_items(items, tokens, label)
    if train_df.isEmpty():
        return scoring_df.select(
            "parent_asin", "label", F.lit(None).cast("string").alias("prediction")
        )
    indexer = StringIndexer(inputCol="label", outputCol="target").fit(train_df)
    stages = [
        _build_hashing_tf(num_features),
        # Complement naive Bayes (Rennie et al., ICML 2003) avoids bias toward majority classes.
        NaiveBayes(
            modelType="complement",
            smoothing=0.02,
            labelCol="target",
            predictionCol="choice",
        ),
        IndexToString(inputCol="choice", outputCol="prediction", labels=indexer.labels),
    ]
    model = _fit_and_save(stages, indexer.transform(train_df), model_path)
    return model.transform(scoring_df).select("parent_asin", "label", "prediction")


def predict_price(
    items: DataFrame,
    model_path: str,
    num_features: int = NUM_HASH_FEATURES,
    l2_penalty: float = L2_PENALTY,
) -> DataFrame:
    """Predict price from categories, store, brand and title using ridge regression on log price."""

    def add_prefix(prefix: str, values: Column) -> Column:
        values = F.array_compact(F.coalesce(values, F.array()))
        return F.transform(
            values, lambda value: F.concat(F.lit(prefix), F.lower(F.trim(value)))
        )

    tokens = F.concat(
        add_prefix("section:", F.array("main_category")),
        add_prefix("node:", F.col("categories")),
        add_prefix("store:", F.array("store")),
        add_prefix("brand:", F.array("brand")),
        tokenize_text("title"),
    )
    train_df, scoring_df = _aggregate_and_split_items(items, tokens, lowest_price())
    prediction = F.lit(None).cast("double")
    if train_count := train_df.count():
        train_df = train_df.withColumn("target", F.ln("label"))
        stages = [
            _build_hashing_tf(num_features),
            _build_ridge_regression(l2_penalty, train_count),
        ]
        scoring_df = _fit_and_save(stages, train_df, model_path).transform(scoring_df)
        prediction = F.exp("prediction")
    return scoring_df.select(
        "parent_asin", F.col("label").alias("price"), prediction.alias("prediction")
    )


def predict_rating_from_text(
    reviews: DataFrame,
    model_path: str,
    num_features: int = NUM_HASH_FEATURES,
    l2_penalty: float = L2_PENALTY,
) -> DataFrame:
    """Return the holdout users' reviews with a text-based rating estimate in ``prediction``."""
    tokenized = reviews.withColumn(
        "tokens", tokenize_text(combine_text("title", "text"))
    )
    holdout_df = tokenized.filter(in_sample("user_id"))
    train_df = checkpointed(
        tokenized.filter(~in_sample("user_id")).select(
            F.array_distinct("tokens").alias("tokens"),
            within_stars(F.col("rating")).alias("target"),
        )
    )
    prediction = F.lit((MIN_STARS + MAX_STARS) / 2)
    if train_count := train_df.count():
        normalizer = Normalizer(inputCol="present", outputCol="features")
        stages = [
            _build_hashing_tf(num_features, "present"),
            normalizer,
            _build_ridge_regression(l2_penalty, train_count),
        ]
        holdout_df = _fit_and_save(stages, train_df, model_path).transform(holdout_df)
        prediction = within_stars(F.col("prediction"))
    return holdout_df.select(*reviews.columns, prediction.alias("prediction"))
