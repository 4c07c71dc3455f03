"""Rating prediction jobs, evaluated on a holdout of user-title pairs first rated at or after a cutoff time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, sqrt

from reelkin.learning.biases import BiasModel, mean_rating
from reelkin.learning.factors import RatingModel
from reelkin.learning.genres import predict_from_genres
from reelkin.operators.catalogue import Catalogue
from reelkin.operators.cells import RatingMatrix, title_totals
from reelkin.operators.embedding import Embedding
from reelkin.operators.personal import predict_from_neighbors
from reelkin.plans.inputs import (
    HOLDOUT_START,
    JobInputs,
    resolve_output_dir,
    publish_report,
)
from reelkin.scratch import stage
from reelkin.settings import COSINE_PRESET
from reelkin.sources.stored import publish


def rating_biases(
    spark: SparkSession, data_dir: str, penalty: float = 5.0
) -> DataFrame:
    """Return a baseline rating for every user and title, fitted jointly to separate user bias from title bias."""
    inputs = JobInputs(spark, data_dir)
    biases = BiasModel.exact(inputs.observed_cells, penalty)

    def compute_baselines(kind: str, bias_df: DataFrame, entity: Column) -> DataFrame:
        baseline = biases.mean + col(f"{kind}_bias")
        return bias_df.select(
            lit(kind).alias("kind"),
            entity.alias("entity"),
            "n_cells",
            baseline.alias("baseline"),
        )

    user_baselines = compute_baselines(
        "user", biases.users, col("user_id").cast("string")
    )
    return user_baselines.union(
        compute_baselines("title", inputs.catalogue.decode(biases.titles), col("title"))
    )


def predict_ratings_neighbors(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HOLDOUT_START,
    n_neighbors: int = 5,
) -> DataFrame:
    """Predict holdout ratings from the same user's ratings of the most similar titles (item-based kNN)."""
    inputs = JobInputs(spark, data_dir)
    training, test = inputs.split(start)
    matrix = RatingMatrix.of(training, COSINE_PRESET.user_min, COSINE_PRESET.title_min)
    predictions = predict_from_neighbors(
        Embedding.of(matrix, COSINE_PRESET.rank), test, n_neighbors
    )
    return _decode_predictions(predictions, inputs.catalogue, "n_used")


def predict_ratings_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict holdout ratings from user and title latent factors trained on observed ratings only.

    Writes the ``model``, and a ``report`` comparing its RMSE on known users and titles with a
    title-mean baseline.
    """
    inputs = JobInputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    training, test = inputs.split(start)
    model = RatingModel.fit(training)
    users = model.biases.users.join(model.factors.users, "user_id")
    titles = inputs.catalogue.decode(
        model.biases.titles.join(model.factors.titles, "title_id")
    ).drop("title_id")
    parameters = users.unionByName(titles, allowMissingColumns=True).withColumn(
        "mean", lit(model.biases.mean)
    )
    publish(parameters, f"{output}/model")

    predictions = stage(
        model.predict(test)
        .join(model.biases.users.select("user_id", "user_bias"), "user_id", "left")
        .join(stage(title_totals(training)), "title_id", "left")
        .withColumn(
            "warm", col("user_bias").isNotNull() & col("title_mean").isNotNull()
        )
    )
    _publish_error_metrics(predictions.filter("warm"), col("title_mean"), output)
    return _decode_predictions(predictions, inputs.catalogue, "warm")


def predict_ratings_content(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict holdout ratings from each user's genre preferences, including for titles with no ratings.

    Writes a ``report`` comparing the RMSE on known users with a global-mean baseline.
    """
    inputs = JobInputs(spark, data_dir)
    training, test = inputs.split(start)
    predictions = stage(
        predict_from_genres(training, inputs.catalogue.genre_sets(), test)
    )
    _publish_error_metrics(
        predictions.filter("known_user"),
        lit(mean_rating(training)),
        resolve_output_dir(spark, output),
    )
    return _decode_predictions(predictions, inputs.catalogue, "known_user")


def _decode_predictions(
    predictions: DataFrame, catalogue: Catalogue, extra_col: str
) -> DataFrame:
    return catalogue.decode(predictions).select(
        "user_id", "title", col("rating").alias("actual"), extra_col, "predicted"
    )


def _publish_error_metrics(
    predictions: DataFrame, baseline: Column, output: str
) -> None:
    def rmse(predicted: Column) -> Column:
        return sqrt(avg((predicted - col("rating")) ** 2))

    metrics = rmse(col("predicted")).alias("rmse"), rmse(baseline).alias(
        "baseline_rmse"
    )
    publish_report(
        predictions.agg(count("*").alias("n_rows"), *metrics), f"{output}/report"
    )
