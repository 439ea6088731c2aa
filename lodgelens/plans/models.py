"""Models trained with Spark ML on the listing tables.

* ``area_from_description`` learns a listing's neighbourhood group from its
  description words, with labels from the point-in-polygon join, and reports
  accuracy on listings held out from training next to the accuracy of always
  answering the most common group.
* ``price_suggestion_model`` learns a nightly price from room type, amenities,
  position, neighbourhood and description words, and scores every current
  listing.

Both train on current listings (one row per id), and the held-out share is
chosen by a hash of the id, so a listing can never sit on both sides of the
split and the split is the same however rows are partitioned or recomputed.
Training is distributed: Naive Bayes is one aggregation pass over hashed term
counts, linear regression runs its optimiser over partitioned data with
fixed-size (hashed) feature vectors, so the model size does not grow with the
vocabulary.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.text import amenity_list, price_value, tokens
from lodgelens.plans.listings import labelled_current_listings
from lodgelens.session import checkpoint_root

HELD_OUT = 0.2
SEED = 2017
# Hashed vocabulary sizes: words for the group classifier and for prices.
GROUP_WORD_FEATURES = 1 << 18
PRICE_WORD_FEATURES = 1 << 12


def held_out_rows(held_out: float = HELD_OUT, seed: int = SEED):
    """True for the share ``held_out`` of listing ids, fixed by a hash of the id."""
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(round(held_out * 10_000)))


def _category(col):
    """A trimmed, lower-cased category that is never empty, as ML attribute names must not be."""
    value = F.lower(F.trim(F.coalesce(col, F.lit(""))))
    return F.when(value == "", F.lit("(none)")).otherwise(value)


def group_accuracy(labelled: DataFrame, held_out: float = HELD_OUT, seed: int = SEED) -> DataFrame:
    """Train a group classifier on description words and score the held-out listings.

    ``labelled`` holds id, description and neighbourhood_group. Groups are
    compared ignoring case and surrounding spaces; listings in no group take no
    part. One row: listings trained on and tested on, classes seen in
    training, the held-out accuracy and that of always answering the most
    common training group.
    """
    checkpoint_root(labelled.sparkSession)
    # Every fitted stage and the evaluation read the rows again; a checkpoint
    # in the shared folder computes the labelling join once and cuts lineage.
    data = labelled.select(
        "id", _category(F.col("neighbourhood_group")).alias("group"), tokens("description").alias("tokens")
    ).where(F.col("group") != "(none)").checkpoint()
    split = held_out_rows(held_out, seed)
    train, test = data.where(~split), data.where(split)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="group", outputCol="label", handleInvalid="keep"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=GROUP_WORD_FEATURES),
            NaiveBayes(modelType="multinomial", smoothing=1.0),
        ]
    )
    model = pipeline.fit(train)
    groups = train.groupBy("group").count()
    majority = groups.orderBy(F.desc("count"), F.asc("group")).limit(1).select("group").first()
    trained = groups.agg(F.sum("count")).first()[0] or 0
    majority_group = majority[0] if majority is not None else None
    return (
        model.transform(test)
        .agg(
            F.count(F.lit(1)).alias("test_listings"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("group") == F.lit(majority_group)).cast("double")).alias("majority_accuracy"),
        )
        .select(
            F.lit(trained).cast("long").alias("train_listings"),
            "test_listings",
            F.lit(len(model.stages[0].labels)).alias("classes"),
            "accuracy",
            "majority_accuracy",
        )
    )


def area_from_description(spark: SparkSession, data_dir: str, held_out: float = HELD_OUT, seed: int = SEED) -> DataFrame:
    """Held-out accuracy of predicting a listing's neighbourhood group from its description."""
    return group_accuracy(labelled_current_listings(spark, data_dir), held_out, seed)


def price_features(labelled: DataFrame) -> DataFrame:
    """Model inputs of every listing: categories, amenity entries, words and position."""
    has_position = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return labelled.select(
        "id",
        "room_type",
        _category(F.col("room_type")).alias("room_category"),
        _category(F.col("neighbourhood")).alias("area_category"),
        price_value("price").alias("price_value"),
        amenity_list("amenities").alias("amenity_list"),
        tokens("description").alias("tokens"),
        F.when(has_position, F.col("latitude")).otherwise(0.0).alias("lat"),
        F.when(has_position, F.col("longitude")).otherwise(0.0).alias("lon"),
        F.when(has_position, 0.0).otherwise(1.0).alias("no_position"),
    ).withColumn("log_price", F.log1p("price_value"))


def price_pipeline() -> Pipeline:
    """One-hot room type and area, hashed amenities, IDF-weighted hashed words, position; elastic-net regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="room_category", outputCol="room_ix", handleInvalid="keep"),
            StringIndexer(inputCol="area_category", outputCol="area_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["room_ix", "area_ix"], outputCols=["room_vec", "area_vec"], handleInvalid="keep"),
            HashingTF(inputCol="amenity_list", outputCol="amenity_vec", binary=True, numFeatures=PRICE_WORD_FEATURES),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=PRICE_WORD_FEATURES),
            IDF(inputCol="tf", outputCol="words_vec"),
            VectorAssembler(
                inputCols=["room_vec", "area_vec", "amenity_vec", "words_vec", "lat", "lon", "no_position"],
                outputCol="features",
            ),
            LinearRegression(
                featuresCol="features", labelCol="log_price", regParam=0.05, elasticNetParam=0.5, maxIter=100
            ),
        ]
    )


def suggest_prices(labelled: DataFrame, held_out: float = HELD_OUT, seed: int = SEED) -> DataFrame:
    """Fit on log price of priced listings outside the held-out share; score every listing.

    Columns: id, room_type, price_value (the listed price, null when
    unreadable), suggested_price and held_out (whether the listing was kept
    out of training, so its suggestion is an honest out-of-sample estimate).
    """
    checkpoint_root(labelled.sparkSession)
    # Five stages are fitted over the same rows; the checkpoint computes the
    # labelling join once and cuts lineage before training.
    features = price_features(labelled).withColumn("held_out", held_out_rows(held_out, seed)).checkpoint()
    model = price_pipeline().fit(features.where((F.col("price_value") > 0) & ~F.col("held_out")))
    return model.transform(features).select(
        "id", "room_type", "price_value", F.expm1("prediction").alias("suggested_price"), "held_out"
    )


def price_suggestion_model(spark: SparkSession, data_dir: str, held_out: float = HELD_OUT, seed: int = SEED) -> DataFrame:
    """A suggested nightly price for every current listing."""
    return suggest_prices(labelled_current_listings(spark, data_dir), held_out, seed)
