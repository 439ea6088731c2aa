"""DuckDB spellings of the column rules, for the SQL statements that restate
what a job returns (used to test the Spark jobs against a second engine)."""


def price_sql(col: str) -> str:
    """Price text without '$' and ',' as a double, null when not a decimal."""
    p = f"regexp_replace({col}, '[$,]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({p}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({p} AS DOUBLE) END)"


def amenities_sql(col: str) -> str:
    """Amenity entries: braces and quotes removed, split at commas, trailing empties dropped."""
    t = f"regexp_replace(coalesce({col}, ''), '[{{}}\"]', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, ',+') THEN CAST([] AS VARCHAR[]) "
        f"ELSE string_split(regexp_replace({t}, ',+$', ''), ',') END)"
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(6371.0 * (2.0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"
    )


def common_count_sql(cand: str, anchor: str) -> str:
    return f"CAST(len(list_filter({cand}, lambda x: list_contains({anchor}, x))) AS INTEGER)"


# Current listings: per id the row with the latest last_scraped, then scrape_id.
CURRENT_LISTINGS_SQL = """
current AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) = 1)"""
