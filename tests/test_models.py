"""Models: planted signal is learned, held-out checks on the tables, split laws."""

import random

from pyspark.sql import functions as F

from lodgelens.plans import models
from oracle import data_dir

GROUP_WORDS = {"North": "harbour lighthouse pier", "South": "vineyard orchard meadow", "East": "tower market subway"}


def _labelled(spark, n=600, seed=7):
    # Invented listings: each group's descriptions share a few marker words,
    # each room type has its own price level; odd rows have no group, no
    # description, no position or an unreadable price.
    rnd = random.Random(seed)
    rooms = {"Entire home/apt": 200.0, "Private room": 80.0, "Shared room": 35.0}
    rows = []
    for i in range(n):
        group = rnd.choice(list(GROUP_WORDS))
        room = rnd.choice(list(rooms))
        filler = " ".join(rnd.choice(["cosy", "bright", "quiet", "flat", "room", "view"]) for _ in range(6))
        price = rooms[room] * rnd.uniform(0.8, 1.25)
        rows.append((str(i), f"{filler} {GROUP_WORDS[group]}", group, f"{group} {i % 4}", room,
                     f"${price:,.2f}", '{TV,Wifi}', 40.0 + rnd.random() / 10, -74.0 + rnd.random() / 10))
    rows += [
        ("odd-1", None, "", "", "Private room", "$80.00", "{}", None, None),
        ("odd-2", "harbour pier", None, None, " private ROOM ", "n/a", None, 40.0, -74.0),
        ("odd-3", "", "North", "North 1", "", "$0.00", "{}", 40.0, -74.0),
    ]
    return spark.createDataFrame(
        rows,
        "id string, description string, neighbourhood_group string, neighbourhood string, room_type string, "
        "price string, amenities string, latitude double, longitude double",
    )


def test_split_is_fixed_by_id_and_near_the_asked_share(spark):
    ids = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    a = ids.where(models.held_out_rows(0.2, 5)).select("id")
    b = ids.repartition(7).where(models.held_out_rows(0.2, 5)).select("id")
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert 0.18 < a.count() / 20000 < 0.22


def test_group_classifier_learns_planted_words(spark):
    row = models.group_accuracy(_labelled(spark)).first()
    assert row.classes == 3
    assert row.train_listings + row.test_listings == 601  # odd-3 has a group, odd-1 and odd-2 none
    assert row.test_listings > 60
    assert row.accuracy > 0.95
    assert row.majority_accuracy < 0.5


def test_price_model_beats_the_mean_on_held_out_rows(spark):
    scored = models.suggest_prices(_labelled(spark)).cache()
    assert scored.count() == 603
    assert scored.select("id").distinct().count() == 603
    assert scored.where(F.col("suggested_price").isNull() | F.isnan("suggested_price")).count() == 0
    train_mean = scored.where("not held_out and price_value > 0").select(F.avg(F.log1p("price_value"))).first()[0]
    test = scored.where("held_out and price_value > 0")
    err = test.select(
        F.sqrt(F.avg(F.pow(F.log1p("price_value") - F.log1p("suggested_price"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.log1p("price_value") - F.lit(train_mean), 2))).alias("mean"),
    ).first()
    assert err.model < 0.5 * err.mean
    unreadable = scored.where("id = 'odd-2'").first()
    assert unreadable.price_value is None and 40 < unreadable.suggested_price < 200


def test_models_on_the_tables(spark):
    folder = data_dir("sf0.01")
    acc = models.area_from_description(spark, folder).first()
    assert acc.test_listings > 0 and acc.classes >= 2
    assert 0.0 <= acc.accuracy <= 1.0
    scored = models.price_suggestion_model(spark, folder).cache()
    current = spark.read.parquet(f"{folder}/listings.parquet").select("id").distinct().count()
    assert scored.count() == current == scored.select("id").distinct().count()
    train_mean = scored.where("not held_out and price_value > 0").select(F.avg(F.log1p("price_value"))).first()[0]
    err = scored.where("held_out and price_value > 0").select(
        F.sqrt(F.avg(F.pow(F.log1p("price_value") - F.log1p("suggested_price"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.log1p("price_value") - F.lit(train_mean), 2))).alias("mean"),
    ).first()
    assert err.model < err.mean
