"""Listing-table jobs: typed ingest with quarantine, current state, scrape
history, duplicates, hosts, amenities, prices and density layers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.text import amenity_list, price_value
from lodgelens.operators import spatial
from lodgelens.operators.current import current_listings as latest_rows
from lodgelens.plans.neighbourhoods import POINT_LABELS_SQL, label_listings, neighbourhood_index
from lodgelens.plans.sql_text import CURRENT_LISTINGS_SQL, amenities_sql, price_sql
from lodgelens.session import work_dir
from lodgelens.sources.schemas import LISTING_COLUMNS, LISTINGS
from lodgelens.sources.sinks import stored
from lodgelens.sources.tables import read_listings


def distinct_rows(listings: DataFrame) -> DataFrame:
    """Exact repeats once. Rows equal in (id, scrape_id) are copies of each
    other, so those two columns decide, which keeps the shuffle key small."""
    return listings.dropDuplicates(["id", "scrape_id"])


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: why a listing row fails validation ([] when it is good)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = [
        (price_value("price").isNull(), "bad_price"),
        (lat.isNull() | lon.isNull(), "no_position"),
        ((lat == 0) & (lon == 0), "zero_position"),
        ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range"),
    ]
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]
    return df.withColumn("reasons", F.array_compact(F.array(*flags)))


def typed_listings(checked: DataFrame) -> DataFrame:
    """The good rows of ``quarantine_reasons`` with price_value and amenity_list."""
    return checked.where(F.size("reasons") == 0).select(
        *LISTING_COLUMNS, price_value("price").alias("price_value"), amenity_list("amenities").alias("amenity_list")
    )


def ingest_listings(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Typed listings: distinct good rows plus price_value and amenity_list.

    Bad rows, with all their reasons, go to ``quarantine``. Both tables are
    written to a fresh work folder where no path is given.
    """
    checked = quarantine_reasons(distinct_rows(read_listings(spark, data_dir)))
    folder = work_dir(spark, "listings")
    checked.where(F.size("reasons") > 0).write.parquet(quarantine or f"{folder}/quarantine")
    return stored(typed_listings(checked), output or f"{folder}/table")


def listing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bad rows and distinct ids per validation reason."""
    checked = quarantine_reasons(distinct_rows(read_listings(spark, data_dir).select(
        "id", "scrape_id", "price", "latitude", "longitude")))
    return checked.select("id", F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")
    )


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of scrape rows into the current-listings table.

    The newest row per id wins (last_scraped, then scrape_id), so merging in
    any order, in pieces, or twice gives the same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_rows(rows)


def current_listings(
    spark: SparkSession, data_dir: str, output: str | None = None, previous: str | None = None
) -> DataFrame:
    """Merges the scrape rows in ``data_dir`` into the current-listings table.

    ``previous`` is the folder of the table's last version (none for a new
    table). The merged table is written as a new version to ``output`` (a
    fresh folder under the checkpoint root by default) and read back, so
    the previous version is never overwritten while it is read and the
    returned table has no lineage back to the scrape rows. However many
    scrapes the batch holds, this is one aggregation: the newest row per id
    wins, so one merge equals merging scrape by scrape.
    """
    batch = read_listings(spark, data_dir)
    current = spark.read.schema(LISTINGS).parquet(previous) if previous else None
    path = output or work_dir(spark, "current_listings")
    merge_current(current, batch).write.mode("errorifexists").parquet(path)
    return spark.read.schema(LISTINGS).parquet(path)


def incremental_merge_labels(current: DataFrame | None, batch: DataFrame, index) -> DataFrame:
    """Merge a batch into the labelled current-listings table.

    Only ids that are new, or whose winning row moved, are labelled again;
    every other id keeps its stored labels.
    """
    newest = latest_rows(batch)
    if current is None:
        return label_listings(newest, index)
    stored = current.select(
        "id",
        F.struct(*LISTING_COLUMNS).alias("_old"),
        F.col("neighbourhood").alias("_old_nb"),
        F.col("neighbourhood_group").alias("_old_grp"),
    )
    b = newest.select("id", F.struct(*LISTING_COLUMNS).alias("_new"))
    j = b.join(stored, "id", "full_outer")
    newer = F.col("_old").isNull() | (
        F.col("_new").isNotNull()
        & (F.struct("_new.last_scraped", "_new.scrape_id") > F.struct("_old.last_scraped", "_old.scrape_id"))
    )
    win = j.withColumn("_row", F.when(newer, F.col("_new")).otherwise(F.col("_old")))
    moved = newer & (
        F.col("_old").isNull()
        | ~F.col("_new.latitude").eqNullSafe(F.col("_old.latitude"))
        | ~F.col("_new.longitude").eqNullSafe(F.col("_old.longitude"))
    )
    win = win.withColumn("_moved", moved)
    keep = win.where(~F.col("_moved")).select("_row.*", F.col("_old_nb").alias("neighbourhood"),
                                              F.col("_old_grp").alias("neighbourhood_group"))
    relabel = label_listings(win.where(F.col("_moved")).select("_row.*"), index)
    return keep.unionByName(relabel)


def incremental_neighborhood_labels(
    spark: SparkSession, data_dir: str, output: str | None = None, previous: str | None = None
) -> DataFrame:
    """Merges the scrape rows in ``data_dir`` into the labelled current-listings table.

    ``previous`` is the folder of the table's last version (none for a new
    table); only ids that are new or whose position moved go through the
    spatial join. The result is written as a new version to ``output`` (a
    fresh folder under the checkpoint root by default) and read back.
    """
    from lodgelens.plans.keywords import ENRICHED

    batch = read_listings(spark, data_dir)
    current = spark.read.schema(ENRICHED).parquet(previous) if previous else None
    path = output or work_dir(spark, "labelled_current")
    incremental_merge_labels(current, batch, neighbourhood_index(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(ENRICHED).parquet(path)


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in two or more rows: rows, distinct rows, scrapes and exact copies.

    Rows equal in (id, scrape_id) are copies of each other, so only these two
    columns are read; a second aggregation per id follows.
    """
    copies = read_listings(spark, data_dir).groupBy("id", "scrape_id").agg(F.count(F.lit(1)).alias("copies"))
    per_id = copies.groupBy("id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("scrape_id").alias("scrapes"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        "id", "rows", "distinct_rows", "scrapes", (F.col("rows") - F.col("distinct_rows")).alias("exact_copies")
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (id, scrape_id) with its price and the change since the id's previous row."""
    rows = distinct_rows(read_listings(spark, data_dir).select("id", "scrape_id", "last_scraped", "price"))
    rows = rows.withColumn("price_value", price_value("price")).withColumn("_ts", F.unix_micros("last_scraped"))
    earlier = Window.partitionBy("id").orderBy("_ts").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max_by(F.col("price_value"), F.struct("_ts", "scrape_id")).over(earlier)
    return rows.select(
        "id", "scrape_id", "last_scraped", "price_value", prev.alias("previous_price")
    ).withColumn("change", F.col("price_value") - F.col("previous_price"))


def scrape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape: rows, ids, ids new to that scrape, ids whose price text changed."""
    rows = distinct_rows(read_listings(spark, data_dir).select("id", "scrape_id", "price"))
    by_id = Window.partitionBy("id").orderBy("scrape_id")
    marked = rows.select(
        "id",
        "scrape_id",
        (F.row_number().over(by_id) == 1).alias("first_seen"),
        F.lag("scrape_id").over(by_id).alias("_prev_scrape"),
        F.lag("price").over(by_id).alias("_prev_price"),
        "price",
    )
    changed = F.col("_prev_scrape").isNotNull() & ~F.col("price").eqNullSafe(F.col("_prev_price"))
    return marked.groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct(F.when(F.col("first_seen"), F.col("id"))).alias("new_ids"),
        F.countDistinct(F.when(changed, F.col("id"))).alias("price_changes"),
    )


def host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings per host, room types, entire homes and share of all."""
    cur = latest_rows(read_listings(spark, data_dir), "host_id", "room_type")
    total = cur.agg(F.count(F.lit(1))).scalar()
    return cur.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("room_type").alias("room_types"),
        F.count(F.when(F.col("room_type") == "Entire home/apt", F.lit(1))).alias("entire_homes"),
    ).withColumn("share", F.col("listings").cast("double") / total.cast("double"))


def amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows offering each amenity entry and its occurrences over all rows.

    Both aggregates are partitioned on the amenity, so the join adds no shuffle.
    """
    lists = read_listings(spark, data_dir).select(amenity_list("amenities").alias("a"))
    occ = lists.select(F.explode("a").alias("amenity")).groupBy("amenity").agg(F.count(F.lit(1)).alias("occurrences"))
    rows = lists.select(F.explode(F.array_distinct("a")).alias("amenity")).groupBy("amenity").agg(
        F.count(F.lit(1)).alias("listings")
    )
    return rows.join(occ, "amenity").select("amenity", "listings", "occurrences")


def listing_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids and mean price per 0.01-degree cell."""
    rows = read_listings(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy(
        F.floor(F.col("latitude") * 100).alias("cell_lat"), F.floor(F.col("longitude") * 100).alias("cell_lon")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("id").alias("distinct_ids"),
        F.avg(price_value("price")).alias("mean_price"),
    )


def labelled_current_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current listings, or ``columns`` of them, with neighbourhood labels from the spatial join."""
    cur = latest_rows(read_listings(spark, data_dir), *columns)
    return label_listings(cur, neighbourhood_index(spark, data_dir))


def area_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean price of priced current listings per label and room type."""
    current = labelled_current_listings(spark, data_dir, "longitude", "latitude", "room_type", "price")
    priced = current.withColumn("p", price_value("price")).where(F.col("p").isNotNull())
    return priced.groupBy("neighbourhood", "neighbourhood_group", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("p").alias("min_price"),
        F.max("p").alias("max_price"),
        F.avg("p").alias("mean_price"),
    )


def approx_price_quantiles_by_area(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of current prices per label, rank error at most 1/accuracy."""
    current = labelled_current_listings(spark, data_dir, "longitude", "latitude", "room_type", "price")
    priced = current.withColumn("p", price_value("price")).where(F.col("p").isNotNull())
    q = F.percentile_approx("p", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("neighbourhood", "neighbourhood_group").agg(
        F.count(F.lit(1)).alias("listings"), q.alias("q")
    ).select(
        "neighbourhood", "neighbourhood_group", "listings",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def area_listing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings per square kilometre of every neighbourhood feature.

    A feature's area is the shoelace area of its rings on a local
    equirectangular projection (km per degree of longitude scaled by the cos
    of the ring's mean latitude), outer rings positive and holes negative.
    Listings are current listings whose position the feature contains.
    """
    from lodgelens.functions.geo import KM_PER_DEGREE
    from lodgelens.sources.tables import read_neighbourhoods

    areas = read_neighbourhoods(spark, data_dir)

    def ring_area(ring):
        n = F.size(ring)
        mean_lat = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + F.get(v, 1)) / n
        kx = F.lit(KM_PER_DEGREE) * F.cos(F.radians(mean_lat))
        ky = F.lit(KM_PER_DEGREE)

        def term(i):
            a, b = F.get(ring, i), F.get(ring, (i + 1) % n)
            return F.get(a, 0) * kx * F.get(b, 1) * ky - F.get(b, 0) * kx * F.get(a, 1) * ky

        s = F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), term), F.lit(0.0), lambda acc, x: acc + x)
        return F.when(n >= 3, F.abs(s) / 2).otherwise(F.lit(0.0))

    def polygon_area(poly):
        areas_ = F.transform(poly, ring_area)
        outer = F.coalesce(F.get(areas_, 0), F.lit(0.0))
        holes = F.aggregate(F.slice(areas_, 2, F.size(areas_)), F.lit(0.0), lambda acc, x: acc + x)
        return F.when(F.size(poly) > 0, outer - holes).otherwise(F.lit(0.0))

    polys = F.coalesce(F.col("geometry.coordinates"), F.array().cast("array<array<array<array<double>>>>"))
    feature_area = areas.select(
        "feature_pos",
        F.col("properties.neighbourhood").alias("neighbourhood"),
        F.coalesce(F.col("properties.neighbourhood_group"), F.lit("")).alias("neighbourhood_group"),
        F.aggregate(F.transform(polys, polygon_area), F.lit(0.0), lambda acc, x: acc + x).alias("area_km2"),
    )
    cur = latest_rows(read_listings(spark, data_dir), "longitude", "latitude")
    inside = spatial.with_containing(cur, neighbourhood_index(spark, data_dir))
    counts = inside.select(F.explode("containing.feature_pos").alias("feature_pos")).groupBy("feature_pos").agg(
        F.count(F.lit(1)).alias("listings")
    )
    return feature_area.join(counts, "feature_pos", "left").select(
        "feature_pos",
        "neighbourhood",
        "neighbourhood_group",
        "area_km2",
        F.coalesce("listings", F.lit(0)).alias("listings"),
        F.when(F.col("area_km2") > 0, F.coalesce("listings", F.lit(0)) / F.col("area_km2")).alias("listings_per_km2"),
    )


LISTING_QUARANTINE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (id, scrape_id) id, scrape_id, price, latitude, longitude FROM listings),
r AS (
  SELECT id, unnest(list_filter([
    CASE WHEN {price_sql('price')} IS NULL THEN 'bad_price' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position' END,
    CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_position' END,
    CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range' END],
    lambda x: x IS NOT NULL)) AS reason FROM d)
SELECT reason, count(*) AS rows, count(DISTINCT id) AS ids FROM r GROUP BY reason
"""

INGEST_LISTINGS_SQL = f"""
SELECT DISTINCT ON (id, scrape_id) *, {price_sql('price')} AS price_value, {amenities_sql('amenities')} AS amenity_list
FROM listings
WHERE {price_sql('price')} IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT (latitude = 0 AND longitude = 0) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

CURRENT_LISTINGS_SQL_TEXT = "WITH " + CURRENT_LISTINGS_SQL + "\nSELECT * FROM current"

DUPLICATE_LISTING_ROWS_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM listings GROUP BY ALL)
SELECT id, sum(copies) AS rows, count(*) AS distinct_rows, count(DISTINCT scrape_id) AS scrapes,
       sum(copies) - count(*) AS exact_copies
FROM c GROUP BY id HAVING sum(copies) >= 2
"""

LISTING_PRICE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (id, scrape_id) id, scrape_id, last_scraped, {price_sql('price')} AS price_value
           FROM listings)
SELECT *, price_value - previous_price AS change FROM (
  SELECT a.id, a.scrape_id, a.last_scraped, a.price_value,
         (SELECT arg_max({{'p': b.price_value}}, b.last_scraped).p FROM d b
          WHERE b.id = a.id AND b.last_scraped < a.last_scraped) AS previous_price
  FROM d a)
"""

SCRAPE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (id, scrape_id) id, scrape_id, price FROM listings),
m AS (SELECT id, scrape_id, price,
             row_number() OVER (PARTITION BY id ORDER BY scrape_id) = 1 AS first_seen,
             lag(scrape_id) OVER (PARTITION BY id ORDER BY scrape_id) AS prev_scrape,
             lag(price) OVER (PARTITION BY id ORDER BY scrape_id) AS prev_price FROM d)
SELECT scrape_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT id) FILTER (WHERE first_seen) AS new_ids,
       count(DISTINCT id) FILTER (WHERE prev_scrape IS NOT NULL AND price IS DISTINCT FROM prev_price) AS price_changes
FROM m GROUP BY scrape_id
"""

HOST_LISTING_COUNTS_SQL = "WITH " + CURRENT_LISTINGS_SQL + """
SELECT host_id, count(*) AS listings, count(DISTINCT room_type) AS room_types,
       count(*) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes,
       count(*) / (SELECT count(*) FROM current) AS share
FROM current GROUP BY host_id
"""

AMENITY_COUNTS_SQL = f"""
WITH l AS (SELECT {amenities_sql('amenities')} AS a FROM listings),
occ AS (SELECT amenity, count(*) AS occurrences FROM (SELECT unnest(a) AS amenity FROM l) GROUP BY amenity),
rws AS (SELECT amenity, count(*) AS listings FROM (SELECT unnest(list_distinct(a)) AS amenity FROM l) GROUP BY amenity)
SELECT amenity, listings, occurrences FROM rws JOIN occ USING (amenity)
"""

LISTING_HEATMAP_CELLS_SQL = f"""
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS listings, count(DISTINCT id) AS distinct_ids, avg({price_sql('price')}) AS mean_price
FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""


_LABELLED_CURRENT_SQL = POINT_LABELS_SQL + ",\n" + CURRENT_LISTINGS_SQL + f""",
lc AS (SELECT c.*, coalesce(b.neighbourhood, '') AS neighbourhood, coalesce(b.neighbourhood_group, '') AS neighbourhood_group,
              {price_sql('c.price')} AS p
       FROM current c LEFT JOIN labels b ON c.longitude = b.longitude AND c.latitude = b.latitude)"""

AREA_PRICE_STATS_SQL = "WITH " + _LABELLED_CURRENT_SQL + """
SELECT neighbourhood, neighbourhood_group, room_type, count(*) AS listings, min(p) AS min_price,
       max(p) AS max_price, avg(p) AS mean_price
FROM lc WHERE p IS NOT NULL GROUP BY ALL
"""
