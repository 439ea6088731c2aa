"""Market reports against DuckDB, on clean and on odd tables."""

import pytest
from pyspark.sql import functions as F

from lodgelens.plans import market
from oracle import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (market.area_income_report, market.AREA_INCOME_REPORT_SQL),
    (market.comparable_prices, market.COMPARABLE_PRICES_SQL),
    (market.missing_amenities, market.MISSING_AMENITIES_SQL),
    (market.events_with_listing_state, market.EVENTS_WITH_LISTING_STATE_SQL),
])
def test_matches_sql(spark, job, sql, scale):
    assert assert_same(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


def test_comparable_prices_of_few_listings(spark, scratch):
    # Invented listings: three flats on one street, one without a price, and a lone room.
    rows = [("a", "flat", "$1,000.00", 0.0), ("b", "flat", "$30.00", 0.1), ("c", "flat", "$50.00", 0.3), ("d", "flat", None, 0.2), ("e", "room", "$9.00", 0.0)]
    listings = spark.createDataFrame([(*x[:3], 0.0, x[3], "2017-01-01", 1) for x in [*rows, rows[0]]], "id string, room_type string, price string, latitude double, longitude double, last_scraped string, scrape_id long")
    listings.withColumn("last_scraped", F.col("last_scraped").cast("timestamp")).write.parquet(f"{scratch}/listings.parquet")
    found = {r.id: (r.comparables, r.typical_price, r.price_ratio) for r in market.comparable_prices(spark, scratch, k=2).collect()}
    assert found == {"a": (2, 40.0, 25.0), "b": (2, 525.0, 30 / 525), "c": (2, 515.0, 50 / 515), "d": (2, 40.0, None)}
