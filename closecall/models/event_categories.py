"""Predict an event's category from its title using naive Bayes on hashed word features."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    trim,
    try_divide,
)

from closecall.functions.literals import typed_literal
from closecall.functions.times import timestamp_literal
from closecall.session import cut_lineage

# Keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**15

# Most hash buckets are empty, so add-one smoothing would outweigh a small training set's counts.
_SMOOTHING = 0.05


def label_events(events: DataFrame, series: DataFrame) -> DataFrame:
    """Deduplicate events and add the trimmed, lowercased series category as `known_category`."""
    label = nullif(lower(trim("category")), lit("")).alias("known_category")
    return (
        events.select("event_ticker", "series_ticker", "title", "created_time")
        .distinct()
        .join(series.select("series_ticker", label), "series_ticker", "left")
    )


def _with_word_counts(events: DataFrame) -> DataFrame:
    title = lower(coalesce("title", lit("")))
    tokenized_df = events.withColumn(
        "words", regexp_extract_all(title, lit(r"[\p{L}\p{M}]+"), 0)
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(tokenized_df)


def predict_categories(
    events: DataFrame, series: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on labelled events created before `train_before` and classify all other events.

    `predicted_category` is null only if the training set is empty.
    """
    labelled_df = cut_lineage(label_events(events, series))
    is_before_cutoff = coalesce(
        col("created_time") < timestamp_literal(train_before), lit(False)
    )
    is_training = isnotnull("known_category") & is_before_cutoff
    train_df = labelled_df.filter(is_training)
    inference_df = labelled_df.filter(~is_training)

    category_names = train_df.agg(sort_array(collect_set("known_category"))).first()[0]
    categories = typed_literal(category_names, "array<string>")
    if len(category_names) > 1:
        label = array_position(categories, col("known_category")) - 1
        examples = _with_word_counts(train_df).withColumn("label", label)
        inference_df = (
            NaiveBayes(smoothing=_SMOOTHING)
            .fit(examples)
            .transform(_with_word_counts(inference_df))
        )
    else:
        inference_df = inference_df.withColumn("prediction", lit(0))
    predicted_category = get(categories, col("prediction").cast("int"))
    return inference_df.select(
        "event_ticker", "known_category", predicted_category.alias("predicted_category")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of predictions that have a known category."""
    is_correct = col("known_category") == col("predicted_category")
    return predictions.agg(
        count("known_category").alias("n_events"),
        try_divide(count_if(is_correct), count("known_category")).alias("accuracy"),
    )
