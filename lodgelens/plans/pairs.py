"""Listing-pair jobs: neighbours within a distance, building clusters,
near-duplicate descriptions and the hosts they link, all over current listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.geo import haversine_km
from lodgelens.functions.text import tokens
from lodgelens.operators import proximity
from lodgelens.operators.current import current_listings
from lodgelens.operators.graph import connected_components
from lodgelens.operators.similarity import similar_pairs, similar_sets
from lodgelens.plans.keywords import TOKENS_SQL
from lodgelens.plans.sql_text import CURRENT_LISTINGS_SQL, haversine_sql
from lodgelens.session import checkpoint_root, work_dir
from lodgelens.sources.sinks import stored
from lodgelens.sources.tables import read_listings


def pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """(id_a, id_b, distance_km), id_a < id_b, for points within ``radius_km``.

    A grid equi-join: each point probes the cells its radius reaches and
    meets the points homed there, so every pair is met once.
    """
    probe = proximity.with_reach_cells(
        points.select(F.col("id").alias("id_a"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a")),
        radius_km, "lat_a", "lon_a",
    )
    home = proximity.with_home_cell(
        points.select(F.col("id").alias("id_b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b")),
        radius_km, "lat_b", "lon_b",
    )
    j = probe.join(home, ["_cy", "_cx"]).where(F.col("id_a") < F.col("id_b"))
    d = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return j.select("id_a", "id_b", d.alias("distance_km")).where(F.col("distance_km") <= F.lit(float(radius_km)))


def _positioned_current(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_listings(read_listings(spark, data_dir).select("id", "last_scraped", "scrape_id", "latitude", "longitude"))
    return cur.where(proximity.valid_position()).select("id", "latitude", "longitude")


def nearby_listing_pairs(spark: SparkSession, data_dir: str, radius_km: float = 0.1) -> DataFrame:
    """Every pair of current listings within 100 metres (by default)."""
    return pairs_within(_positioned_current(spark, data_dir), radius_km)


def building_clusters(spark: SparkSession, data_dir: str, radius_km: float = 0.05) -> DataFrame:
    """Clusters of current listings chained within 50 metres (by default).

    cluster_id is the smallest id of the component; singletons form their own.
    The component graph is built from linear-size links (a star per clique
    cell plus one link per reached neighbouring cell), never from all close
    pairs, so a building holding a large share of the listings stays cheap.
    """
    checkpoint_root(spark)
    points = _positioned_current(spark, data_dir)
    links = proximity.connectivity_links(points, radius_km)
    comps = connected_components(points.select("id"), links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select("id", F.col("component").alias("cluster_id"), "cluster_size")


def near_duplicate_descriptions(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current listings whose description word sets have Jaccard >= 0.8.

    Exact: every qualifying pair is found, by prefix filtering.
    """
    cur = current_listings(read_listings(spark, data_dir).select("id", "last_scraped", "scrape_id", "description"))
    sets = cur.select("id", F.array_distinct(tokens("description")).alias("words"))
    return similar_pairs(sets, threshold)


def host_networks(spark: SparkSession, data_dir: str, threshold: float = 0.8, least_words: int = 20) -> DataFrame:
    """Hosts who reuse each other's descriptions, chained into networks, with what they offer.

    Two hosts are linked when descriptions of theirs, of at least
    ``least_words`` distinct words each, have a Jaccard similarity of
    ``threshold`` or more. Hosts with equally worded descriptions are linked to
    the smallest of them, and only different word sets are compared, so that a
    text that thousands of hosts share makes thousands of links, not millions.
    """
    folder = work_dir(spark, "host-networks")
    current = stored(current_listings(read_listings(spark, data_dir), "host_id", "room_type", "description"), f"{folder}/current")
    sets = current.select("host_id", F.array_sort(F.array_distinct(tokens("description"))).alias("words"))
    sets = stored(sets, f"{folder}/sets").where(F.size("words") >= least_words)
    # Hosts of a text meet by its hash: one of 128 bits, too long for two texts to share by chance.
    sets = sets.select("host_id", F.md5(F.array_join("words", " ")).alias("text"), "words")
    texts = stored(sets.groupBy("text").agg(F.min("host_id").alias("host"), F.first("words").alias("words")), f"{folder}/texts")
    same = sets.select("host_id", "text").distinct().join(texts.select("text", "host"), "text").select(F.col("host_id").alias("src"), F.col("host").alias("dst"))
    alike = similar_sets(texts.select(F.struct("host", "text").alias("id"), "words"), threshold)
    links = same.union(alike.select("id_a.host", "id_b.host")).where("src <> dst")

    hosts = current.groupBy(F.col("host_id").alias("id")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("room_type") == "Entire home/apt").alias("entire_homes")
    )
    networks = hosts.join(connected_components(hosts, links), "id").groupBy(F.col("component").alias("network_id")).agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("listings").alias("listings"), F.sum("entire_homes").alias("entire_homes")
    )
    return networks.where("hosts > 1").withColumn("share", F.col("listings") / F.lit(current.count()))


NEARBY_LISTING_PAIRS_SQL = "WITH " + CURRENT_LISTINGS_SQL + f""",
p AS (SELECT id, latitude, longitude FROM current WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
FROM p a JOIN p b ON a.id < b.id
WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 0.1
"""

BUILDING_CLUSTERS_SQL = "WITH RECURSIVE " + CURRENT_LISTINGS_SQL[1:] + f""",
p AS (SELECT id, latitude, longitude FROM current WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
e AS (SELECT a.id AS src, b.id AS dst FROM p a JOIN p b ON a.id <> b.id
      WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 0.05),
reach(id, r) AS (
  SELECT id, id FROM p
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON reach.r = e.src),
comp AS (SELECT id, min(r) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""

HOST_NETWORKS_SQL = "WITH RECURSIVE " + CURRENT_LISTINGS_SQL[1:] + f""",
sets AS (SELECT DISTINCT host_id, list_sort(list_distinct({TOKENS_SQL})) AS words FROM current),
long_sets AS (SELECT * FROM sets WHERE len(words) >= 20),
links AS (SELECT DISTINCT a.host_id AS src, b.host_id AS dst FROM long_sets a JOIN long_sets b
          ON a.host_id <> b.host_id AND least(len(a.words), len(b.words)) >= 0.8 * greatest(len(a.words), len(b.words))
          AND 1.8 * len(list_intersect(a.words, b.words)) >= 0.8 * (len(a.words) + len(b.words)) - 1e-9),
reach(id, r) AS (SELECT src, src FROM links UNION SELECT reach.id, links.dst FROM reach JOIN links ON reach.r = links.src),
network AS (SELECT id AS host_id, min(r) AS network_id FROM reach GROUP BY id)
SELECT network_id, count(DISTINCT host_id) AS hosts, count(*) AS listings,
       count(*) FILTER (room_type = 'Entire home/apt') AS entire_homes,
       count(*) / (SELECT count(*) FROM current) AS share
FROM network JOIN current USING (host_id) GROUP BY network_id
"""
