"""Neighbourhood jobs: label listings by area and inspect the area file.

All of them share one point-in-polygon join (``operators.spatial``): a
feature contains a point when an eastward ray from it crosses an odd number
of the feature's edges, and where features overlap the one latest in the
file gives the labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators import spatial
from lodgelens.plans import defaults
from lodgelens.session import work_dir
from lodgelens.sources.sinks import stored
from lodgelens.sources.tables import read_listings, read_neighbourhoods


def neighbourhood_index(spark: SparkSession, data_dir: str, area: str | None = None):
    """The banded edge index of all features, or of those matching ``area``."""
    edges = spatial.area_edges(read_neighbourhoods(spark, data_dir))
    if area is not None:
        edges = spatial.matching_areas(edges, area)
    return spatial.area_index(edges)


def label_listings(listings: DataFrame, index) -> DataFrame:
    """Listings rows, every column kept, plus the two labels."""
    return spatial.with_labels(listings, index).select(*listings.columns, "neighbourhood", "neighbourhood_group")


def assign_neighborhoods(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every listings row with the labels of the last area containing it.

    One row out per row in: the listing side is never shuffled when the index
    is broadcast, and nothing is de-duplicated or joined back. The enriched
    table is written to ``output``, or else to a fresh work folder, as Parquet,
    which keeps descriptions holding tabs and newlines intact.
    """
    listings = read_listings(spark, data_dir)
    labelled = label_listings(listings, neighbourhood_index(spark, data_dir))
    return stored(labelled, output or work_dir(spark, "enriched"))


def containing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (listing position, feature) pair where the feature contains it."""
    points = spatial.distinct_points(read_listings(spark, data_dir))
    c = spatial.with_containing(points, neighbourhood_index(spark, data_dir))
    return c.select("longitude", "latitude", F.explode("containing").alias("f")).select(
        "longitude",
        "latitude",
        "f.feature_pos",
        "f.neighbourhood",
        "f.neighbourhood_group",
    )


def last_matching_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contained position, the last containing feature and how many contain it."""
    points = spatial.distinct_points(read_listings(spark, data_dir))
    c = spatial.with_containing(points, neighbourhood_index(spark, data_dir))
    last = F.element_at("containing", -1)
    return c.where(F.size("containing") > 0).select(
        "longitude",
        "latitude",
        last["feature_pos"].alias("feature_pos"),
        last["neighbourhood"].alias("neighbourhood"),
        last["neighbourhood_group"].alias("neighbourhood_group"),
        F.size("containing").alias("n_features"),
    )


def listings_in_area(spark: SparkSession, data_dir: str, area: str = defaults.AREA) -> DataFrame:
    """Listings rows inside any feature whose name or group matches ``area``."""
    listings = read_listings(spark, data_dir).select("id", "scrape_id", "longitude", "latitude")
    c = spatial.with_containing(listings, neighbourhood_index(spark, data_dir, area))
    return c.where(F.size("containing") > 0).select("id", "scrape_id", "longitude", "latitude")


def unmatched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rows that get no label, with the reason."""
    listings = read_listings(spark, data_dir).select("id", "scrape_id", "longitude", "latitude")
    c = spatial.with_containing(listings, neighbourhood_index(spark, data_dir))
    no_position = F.col("longitude").isNull() | F.col("latitude").isNull()
    return c.where(F.size("containing") == 0).select(
        "id",
        "scrape_id",
        "longitude",
        "latitude",
        F.when(no_position, F.lit("no_position")).otherwise(F.lit("outside")).alias("reason"),
    )


def multi_area_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions that two or more features contain, with the listings there."""
    listings = read_listings(spark, data_dir).where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    )
    points = listings.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("listings"))
    c = spatial.with_containing(points, neighbourhood_index(spark, data_dir))
    positions = F.transform("containing", lambda f: f["feature_pos"])
    return c.where(F.size("containing") >= 2).select(
        "longitude",
        "latitude",
        positions.alias("feature_positions"),
        F.size("containing").alias("n_features"),
        F.array_max(positions).alias("winner"),
        "listings",
    )


def area_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of features sharing contained listing positions, with the count."""
    points = spatial.distinct_points(read_listings(spark, data_dir))
    c = spatial.with_containing(points, neighbourhood_index(spark, data_dir)).where(F.size("containing") >= 2)
    a = c.select("longitude", "latitude", F.posexplode("containing").alias("i", "a"), "containing")
    pairs = a.select(
        "a",
        F.explode(F.slice("containing", F.col("i") + 2, F.size("containing"))).alias("b"),
    )
    return pairs.groupBy(
        F.col("a.feature_pos").alias("feature_a"),
        F.col("b.feature_pos").alias("feature_b"),
        F.col("a.neighbourhood").alias("name_a"),
        F.col("b.neighbourhood").alias("name_b"),
    ).agg(F.count(F.lit(1)).alias("shared_points"))


def area_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, distinct ids and priced rows per (neighbourhood, group) label."""
    from lodgelens.functions.text import has_price

    labelled = label_listings(read_listings(spark, data_dir).select("id", "price", "longitude", "latitude"),
                              neighbourhood_index(spark, data_dir))
    return labelled.groupBy("neighbourhood", "neighbourhood_group").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.when(has_price("price"), F.lit(1))).alias("priced"),
    )


def area_geometry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape statistics of every feature: polygons, rings, vertices and defects."""
    areas = read_neighbourhoods(spark, data_dir)
    polys = F.coalesce(F.col("geometry.coordinates"), F.array().cast("array<array<array<array<double>>>>"))
    rings = F.flatten(polys)
    verts = F.flatten(rings)

    def unclosed(r):
        first, last = F.get(r, 0), F.element_at(r, -1)
        return (F.size(r) > 0) & (
            (F.get(first, 0) != F.get(last, 0)) | (F.get(first, 1) != F.get(last, 1))
        )

    return areas.select(
        "feature_pos",
        F.col("properties.neighbourhood").alias("neighbourhood"),
        F.coalesce(F.col("properties.neighbourhood_group"), F.lit("")).alias("neighbourhood_group"),
        F.size(polys).alias("polygons"),
        F.size(rings).alias("rings"),
        F.size(verts).alias("vertices"),
        F.size(F.filter(rings, unclosed)).alias("unclosed_rings"),
        F.size(F.filter(rings, lambda r: F.size(r) < 4)).alias("short_rings"),
        F.size(F.filter(verts, lambda v: (F.get(v, 0) == 0) | (F.get(v, 1) == 0))).alias("zero_vertices"),
        (F.size(polys) == 0).alias("empty"),
    )


def ingest_neighbourhoods(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Edge table of the features with at least one vertex, in file order.

    Features without any vertex go to ``quarantine``. Both tables are written to
    a fresh work folder where no path is given.
    """
    edges = spatial.area_edges(read_neighbourhoods(spark, data_dir))
    folder = work_dir(spark, "neighbourhoods")
    bad = edges.where(F.col("n_vertices") == 0)
    bad.select("feature_pos", "neighbourhood", "neighbourhood_group", F.lit("no_vertex").alias("reason")).write.parquet(
        quarantine or f"{folder}/quarantine"
    )
    return stored(edges.where(F.col("n_vertices") > 0).drop("n_vertices"), output or f"{folder}/table")


# DuckDB statement of containment used by the oracles below: every
# (point, feature) pair whose eastward ray crosses an odd number of edges.
CONTAINMENT_SQL = """
features AS (
  SELECT feature_pos, properties.neighbourhood AS neighbourhood,
         coalesce(properties.neighbourhood_group, '') AS neighbourhood_group,
         geometry.coordinates AS coords
  FROM neighbourhoods),
rings AS (SELECT feature_pos, unnest(flatten(coords)) AS ring FROM features),
raw_edges AS (
  SELECT feature_pos, ring[i][1] AS xa, ring[i][2] AS ya,
         ring[(i % len(ring)) + 1][1] AS xb, ring[(i % len(ring)) + 1][2] AS yb
  FROM (SELECT feature_pos, ring, generate_subscripts(ring, 1) AS i FROM rings)),
edges AS (
  SELECT feature_pos,
         CASE WHEN ya <= yb THEN xa ELSE xb END AS x1, least(ya, yb) AS y1,
         CASE WHEN ya <= yb THEN xb ELSE xa END AS x2, greatest(ya, yb) AS y2
  FROM raw_edges WHERE ya <> yb),
points AS (
  SELECT DISTINCT longitude, latitude FROM listings
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
crossings AS (
  SELECT p.longitude, p.latitude, e.feature_pos, count(*) AS n
  FROM points p JOIN edges e ON e.y1 <= p.latitude AND p.latitude < e.y2
  WHERE (e.x2 - e.x1) * (p.latitude - e.y1) > (e.y2 - e.y1) * (p.longitude - e.x1)
  GROUP BY ALL),
contains AS (
  SELECT c.longitude, c.latitude, c.feature_pos, f.neighbourhood, f.neighbourhood_group
  FROM crossings c JOIN features f USING (feature_pos) WHERE c.n % 2 = 1)
"""

CONTAINING_PAIRS_SQL = "WITH " + CONTAINMENT_SQL + """
SELECT longitude, latitude, feature_pos, neighbourhood, neighbourhood_group FROM contains
"""

LAST_MATCHING_AREA_SQL = "WITH " + CONTAINMENT_SQL + """
SELECT longitude, latitude, max(feature_pos) AS feature_pos,
       arg_max(neighbourhood, feature_pos) AS neighbourhood,
       arg_max(neighbourhood_group, feature_pos) AS neighbourhood_group,
       CAST(count(*) AS INTEGER) AS n_features
FROM contains GROUP BY longitude, latitude
"""

ASSIGN_NEIGHBORHOODS_SQL = "WITH " + CONTAINMENT_SQL + """,
labels AS (
  SELECT longitude, latitude, arg_max(coalesce(neighbourhood, ''), feature_pos) AS neighbourhood,
         arg_max(neighbourhood_group, feature_pos) AS neighbourhood_group
  FROM contains GROUP BY longitude, latitude)
SELECT l.*, coalesce(b.neighbourhood, '') AS neighbourhood, coalesce(b.neighbourhood_group, '') AS neighbourhood_group
FROM listings l LEFT JOIN labels b ON l.longitude = b.longitude AND l.latitude = b.latitude
"""

LISTINGS_IN_EASTMOOR_SQL = "WITH " + CONTAINMENT_SQL + """
SELECT l.id, l.scrape_id, l.longitude, l.latitude FROM listings l
WHERE EXISTS (SELECT 1 FROM contains c
              WHERE c.longitude = l.longitude AND c.latitude = l.latitude
                AND (lower(coalesce(c.neighbourhood, '')) = lower('Eastmoor')
                     OR lower(c.neighbourhood_group) = lower('Eastmoor')))
"""

UNMATCHED_LISTINGS_SQL = "WITH " + CONTAINMENT_SQL + """
SELECT l.id, l.scrape_id, l.longitude, l.latitude,
       CASE WHEN l.longitude IS NULL OR l.latitude IS NULL THEN 'no_position' ELSE 'outside' END AS reason
FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM contains c WHERE c.longitude = l.longitude AND c.latitude = l.latitude)
"""

MULTI_AREA_LISTINGS_SQL = "WITH " + CONTAINMENT_SQL + """,
counts AS (SELECT longitude, latitude, count(*) AS listings FROM listings
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY ALL)
SELECT c.longitude, c.latitude, list_sort(list(c.feature_pos)) AS feature_positions,
       CAST(count(*) AS INTEGER) AS n_features, max(c.feature_pos) AS winner, any_value(n.listings) AS listings
FROM contains c JOIN counts n USING (longitude, latitude)
GROUP BY c.longitude, c.latitude HAVING count(*) >= 2
"""

AREA_OVERLAP_PAIRS_SQL = "WITH " + CONTAINMENT_SQL + """
SELECT a.feature_pos AS feature_a, b.feature_pos AS feature_b, a.neighbourhood AS name_a,
       b.neighbourhood AS name_b, count(*) AS shared_points
FROM contains a JOIN contains b
  ON a.longitude = b.longitude AND a.latitude = b.latitude AND a.feature_pos < b.feature_pos
GROUP BY ALL
"""

AREA_LISTING_COUNTS_SQL = "WITH " + CONTAINMENT_SQL + """,
labels AS (
  SELECT longitude, latitude, arg_max(coalesce(neighbourhood, ''), feature_pos) AS neighbourhood,
         arg_max(neighbourhood_group, feature_pos) AS neighbourhood_group
  FROM contains GROUP BY longitude, latitude),
labelled AS (
  SELECT l.id, l.price, coalesce(b.neighbourhood, '') AS neighbourhood,
         coalesce(b.neighbourhood_group, '') AS neighbourhood_group
  FROM listings l LEFT JOIN labels b ON l.longitude = b.longitude AND l.latitude = b.latitude)
SELECT neighbourhood, neighbourhood_group, count(*) AS listings, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE regexp_matches(regexp_replace(price, '[$,]', '', 'g'),
                                             '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')) AS priced
FROM labelled GROUP BY ALL
"""

AREA_GEOMETRY_REPORT_SQL = """
WITH f AS (
  SELECT feature_pos, properties.neighbourhood AS neighbourhood,
         coalesce(properties.neighbourhood_group, '') AS neighbourhood_group,
         coalesce(geometry.coordinates, []) AS polys
  FROM neighbourhoods),
r AS (SELECT feature_pos, flatten(polys) AS rings FROM f)
SELECT f.feature_pos, neighbourhood, neighbourhood_group,
       CAST(len(polys) AS INTEGER) AS polygons,
       CAST(len(rings) AS INTEGER) AS rings,
       CAST(len(flatten(rings)) AS INTEGER) AS vertices,
       CAST(len(list_filter(rings, lambda g: len(g) > 0 AND (g[1][1] <> g[-1][1] OR g[1][2] <> g[-1][2]))) AS INTEGER) AS unclosed_rings,
       CAST(len(list_filter(rings, lambda g: len(g) < 4)) AS INTEGER) AS short_rings,
       CAST(len(list_filter(flatten(rings), lambda v: v[1] = 0 OR v[2] = 0)) AS INTEGER) AS zero_vertices,
       len(polys) = 0 AS empty
FROM f JOIN r USING (feature_pos)
"""

# Labels of every listing position (last containing feature), in DuckDB.
POINT_LABELS_SQL = CONTAINMENT_SQL + """,
labels AS (
  SELECT longitude, latitude, arg_max(coalesce(neighbourhood, ''), feature_pos) AS neighbourhood,
         arg_max(neighbourhood_group, feature_pos) AS neighbourhood_group
  FROM contains GROUP BY longitude, latitude)"""
