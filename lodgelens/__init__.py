"""lodgelens: Spark-native analytics for short-term rental listings.

The package answers three questions over listing, calendar, availability-feed
and neighbourhood tables, every one of them as a lazy DataFrame plan:

* which words characterise a listing or an area (unlogged TF-IDF),
* which similar listings nearby are free on a date (alternatives),
* which neighbourhood each listing lies in (point-in-polygon join).

Layout:

* ``sources``   declared schemas, table readers, raw text readers and sinks
* ``functions`` column expressions (tokens, prices, amenities, distance, geometry)
* ``operators`` DataFrame -> DataFrame building blocks (spatial join, TF-IDF, ...)
* ``plans``     end-to-end jobs, each a function of ``(spark, data_dir, ...)``
* ``streaming`` Structured Streaming jobs over the availability feed
"""
