"""The TF-IDF sentiment classifier on MLlib.

Stages, kept together as one ``PipelineModel``: NULL text becomes '' (so
every row scores), a regex tokenizer (lower case, split on runs of
characters other than ASCII letters, digits and underscore), the standard
English stop-word list, hashed term counts (MurmurHash3, seed 42), inverse
document frequency fitted on the training rows, and an L2-penalised
logistic regression of positive (1) against negative (0).

Evaluation is aggregation: the confusion matrix is a group-by, the weighted
metrics are derived from its few rows, and the AUC uses MLlib's exact
(unbinned) rank computation, which sorts scores across the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.running import running

TOKEN_GAPS = r"\W+"
NUM_FEATURES = 2048
MAX_ITER = 3
REG_PARAM = 0.01


def text_input_stage() -> SQLTransformer:
    return SQLTransformer(statement="SELECT *, coalesce(text, '') AS text_in FROM __THIS__")


def tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="text_in", outputCol="tokens", pattern=TOKEN_GAPS, toLowercase=True)


def stop_words() -> StopWordsRemover:
    return StopWordsRemover(inputCol="tokens", outputCol="filtered", caseSensitive=False)


def hashing(num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features)


def tokenize(reviews: DataFrame) -> DataFrame:
    """text and its tokens."""
    return tokenizer().transform(text_input_stage().transform(reviews.select("text"))).select("text", "tokens")


def remove_stop_words(tokenized: DataFrame) -> DataFrame:
    """text, tokens and tokens without English stop words."""
    return stop_words().transform(tokenized).select("text", "tokens", "filtered")


def vector_parts(vector: str) -> Column:
    """The indices and values that a vector column stores; dense vectors
    (type 1) get every index listed."""
    parsed = F.unwrap_udt(vector)
    indices = F.when(
        parsed["type"] == 1, F.sequence(F.lit(0), F.size(parsed["values"]) - 1)
    ).otherwise(parsed["indices"])
    return F.struct(indices.alias("indices"), parsed["values"].alias("values"))


def _sparse_parts(df: DataFrame, counts_col: str, values_col: str | None = None) -> DataFrame:
    """text, the indices stored in ``counts_col`` and the aligned values of
    ``values_col`` (default the same vector), which keeps the same indices."""
    counts = vector_parts(counts_col)
    values = counts if values_col is None else vector_parts(values_col)
    return df.select(
        "text",
        counts["indices"].alias("indices"),
        values["values"].alias("values"),
    )


def hashed_tf(filtered: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """text, bucket indices holding a term and the term counts there."""
    tf = hashing(num_features).transform(filtered)
    return _sparse_parts(tf, "tf").withColumnRenamed("values", "counts")


def tf_idf(filtered: DataFrame, fit_rows: DataFrame | None = None, num_features: int = NUM_FEATURES) -> DataFrame:
    """text, indices as in ``hashed_tf`` and count * idf per index; idf is
    fitted on ``fit_rows`` (default: the same rows)."""
    ht = hashing(num_features)
    tf = ht.transform(filtered)
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf if fit_rows is None else ht.transform(fit_rows))
    return _sparse_parts(idf.transform(tf), "tf", "tfidf").withColumnRenamed("values", "weights")


def label_index(rows: DataFrame, label_col: str = "sentiment_label") -> DataFrame:
    """text, the label and its index by descending frequency (ties by the
    label's text) as a double; rows without a label are dropped.  The ranked
    labels, a handful, are one scalar value, so the texts are not moved."""
    labelled = rows.where(F.col(label_col).isNotNull())
    name = F.col(label_col).cast("string")
    counts = labelled.groupBy(name.alias("name")).agg((-F.count(F.lit(1))).alias("n"))
    ranked = counts.agg(F.array_sort(F.collect_list(F.struct("n", "name")))["name"].alias("names")).scalar()
    return labelled.select("text", label_col, (F.array_position(ranked, name) - 1).cast("double").alias("label"))


def classifier_pipeline(
    num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM
) -> Pipeline:
    return Pipeline(
        stages=[
            text_input_stage(),
            tokenizer(),
            stop_words(),
            hashing(num_features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                maxIter=max_iter,
                regParam=reg_param,
                elasticNetParam=0.0,
                family="binomial",
            ),
        ]
    )


def with_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col("sentiment_label").cast("double"))


def fit_classifier(train: DataFrame, **params) -> PipelineModel:
    """Fit on rows of (text, sentiment_label in {0, 1})."""
    return classifier_pipeline(**params).fit(with_label(train))


def coefficients(model: PipelineModel, spark) -> DataFrame:
    """One row per feature bucket, and -1 for the intercept."""
    lr = model.stages[-1]
    values = [(-1, float(lr.intercept))] + [(i, float(v)) for i, v in enumerate(lr.coefficients.toArray())]
    return spark.createDataFrame(values, "feature INT, coefficient DOUBLE")


def positive_probability() -> Column:
    """The positive class's part of a model's ``probability`` vector."""
    return vector_to_array(F.col("probability"))[1]


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` and the positive-class ``probability`` as a
    double; every row is scored, NULL text as no tokens."""
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(
        *keep,
        F.col("prediction"),
        positive_probability().alias("probability"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Rows per observed (label, prediction); absent pairs have no row."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """accuracy and class-size-weighted precision, recall and F1, derived
    from the confusion matrix (one shuffle of at most classes^2 rows)."""
    cm = confusion_matrix(predictions)
    by_label = cm.groupBy(F.col("label").alias("c")).agg(
        F.sum("count").alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("tp"),
    )
    by_prediction = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("count").alias("predicted"))
    per_class = by_label.join(by_prediction, "c", "left").select(
        "n",
        "tp",
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0)).alias("p"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("n")), F.lit(0.0)).alias("r"),
    )
    per_class = per_class.withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")), F.lit(0.0)),
    )
    total = F.sum("n")
    return per_class.agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("n") * F.col("p")) / total).alias("weighted_precision"),
        (F.sum(F.col("n") * F.col("r")) / total).alias("weighted_recall"),
        (F.sum(F.col("n") * F.col("f1")) / total).alias("weighted_f1"),
    )


def roc_auc(predictions: DataFrame) -> float:
    """Exact area under the ROC curve of the positive-class probability
    (ties count one half); computed by MLlib with no binning."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    scores = predictions.select(
        "label",
        array_to_vector(F.array(F.lit(1.0) - F.col("probability"), F.col("probability"))).alias("probability"),
    )
    return float(evaluator.evaluate(scores))


def roc_curve(predictions: DataFrame) -> DataFrame:
    """One point of the ROC curve per distinct score: a review counts as predicted
    positive if its score is at least ``threshold``.

    Scores are totalled in ranges from the greatest down, so no task sorts them all."""
    positive, negative = F.col("label") == 1, F.col("label") == 0
    scored = predictions.select("label", (-F.col("probability")).alias("falling"))
    steps = running(
        scored, [], "falling", {"p": F.when(positive, 1).otherwise(0), "n": F.when(negative, 1).otherwise(0)}
    )
    totals = predictions.select(F.struct(F.count_if(positive).alias("p"), F.count_if(negative).alias("n"))).scalar()
    points = steps.select(
        (F.lit(0.0) - F.col("falling")).alias("threshold"),
        (F.col("p") + F.col("p_before")).cast("bigint").alias("true_positives"),
        (F.col("n") + F.col("n_before")).cast("bigint").alias("false_positives"),
    )
    return points.select(
        "*",
        F.try_divide("true_positives", totals["p"]).alias("true_positive_rate"),
        F.try_divide("false_positives", totals["n"]).alias("false_positive_rate"),
    )


CALIBRATED = "calibrated_probability"


def calibrated(model: PipelineModel, held_back: DataFrame) -> PipelineModel:
    """``model`` with one more stage that corrects its positive-class probability, by
    isotonic regression on rows (text, sentiment_label) that it was not fitted on."""
    correction = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol=CALIBRATED)
    return PipelineModel([*model.stages, correction.fit(model.transform(with_label(held_back)))])


def calibration_error(scored: DataFrame, column: str) -> Column:
    """How far sums of probabilities are from the positive rows (``sentiment_label``)
    in ten equal ranges of ``column``, as a share of all rows."""
    bucket = F.least(F.floor(F.col(column) * 10), F.lit(9))
    ranges = scored.groupBy(bucket.alias("bucket")).agg(
        F.abs(F.sum(column) - F.count_if(F.col("sentiment_label") == 1)).alias("gap"), F.count("*").alias("n")
    )
    return ranges.select(F.sum("gap") / F.sum("n")).scalar()


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
