"""Jobs that evaluate, correct and apply learnt models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import recommend, sampling, sentiment
from reviewlake.plans.jobs import run_together
from reviewlake.session import work_dir
from reviewlake.sources import sinks
from reviewlake.sources.tables import stored


def evaluate_model(spark: SparkSession, model_path: str, held_out: DataFrame, out_dir: str) -> DataFrame:
    """Score ``held_out`` (text, sentiment_label) with the saved model and write one
    report: ``metrics``, ``confusion_matrix`` and ``roc_curve`` below ``out_dir``.
    Returns the points of the curve."""
    base = out_dir.rstrip("/")
    scored = sentiment.score(sentiment.load_model(model_path), sentiment.with_label(held_out.select("text", "sentiment_label")))
    predictions = stored(scored.select("label", "prediction", "probability"), f"{base}/scores")

    def metrics() -> None:
        area = F.lit(sentiment.roc_auc(predictions)).alias("roc_auc")
        sinks.write_json(sentiment.classification_metrics(predictions).select("*", area), f"{base}/metrics", single_file=True)

    run_together(
        metrics,
        lambda: sinks.write_json(sentiment.confusion_matrix(predictions), f"{base}/confusion_matrix", single_file=True),
        lambda: sinks.write_json(sentiment.roc_curve(predictions), f"{base}/roc_curve"),
    )
    return spark.read.schema(
        "threshold DOUBLE, true_positives BIGINT, false_positives BIGINT, true_positive_rate DOUBLE, false_positive_rate DOUBLE"
    ).json(f"{base}/roc_curve")


HELD_BACK = 0.25  # share of the train side that the correction is learned on


def calibrate_model(spark: SparkSession, silver: DataFrame, out_dir: str) -> DataFrame:
    """Fit the sentiment model on part of the train side and its correction on the
    rest, save both as one model, and write the calibration errors on the test side.

    Returns the test side with ``probability`` and ``calibrated_probability``."""
    base = out_dir.rstrip("/")
    sides = stored(sampling.train_test_split(sampling.training_frame(silver)), f"{base}/sides")
    train, test = sampling.split_sides(sides)
    held_back = sampling.unit_draw(42, train.columns, "calibration") < HELD_BACK
    model = sentiment.calibrated(sentiment.fit_classifier(train.where(~held_back)), train.where(held_back))
    sentiment.save_model(model, f"{base}/model")
    scored = stored(
        model.transform(test).select(
            "text", "sentiment_label", sentiment.positive_probability().alias("probability"), sentiment.CALIBRATED
        ),
        f"{base}/scores",
    )
    errors = spark.range(1).select(
        *[sentiment.calibration_error(scored, c).alias(f"{c}_error") for c in ("probability", sentiment.CALIBRATED)]
    )
    sinks.write_json(errors, f"{base}/calibration_errors", single_file=True)
    return scored


TESTED = 0.1  # share of ratings that the prediction error is measured on


def recommend_products(spark: SparkSession, silver: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Suggest ``k`` new products to each reviewer.

    Writes below ``out_dir`` the model learnt from all ratings (``model``), and the
    error of one learnt without a tenth of them on that tenth (``prediction_error``),
    beside the error of always naming the mean."""
    base = out_dir.rstrip("/")
    rated = stored(recommend.ratings(silver), f"{work_dir(spark, 'recommendations')}/ratings")
    tested = sampling.unit_draw(42, ["user_id", "asin"], "recommendations") < TESTED
    trial = recommend.fit_tastes(rated.where(~tested))
    known = recommend.predicted_ratings(trial, rated.where(tested)).where("predicted_rating is not null")
    mean = rated.where(~tested).agg(F.avg("rating")).first()[0]
    errors = known.agg(
        F.count("*").alias("ratings"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("predicted_rating"), 2))).alias("root_mean_square_error"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).alias("error_of_the_mean"),
    )
    sinks.write_json(errors, f"{base}/prediction_error", single_file=True)
    model = recommend.save_tastes(recommend.fit_tastes(rated), f"{base}/model")
    return recommend.suggestions(model, rated, k)
