"""cinelake: Spark-native analytics over film and television title dumps.

The library turns landed tab-separated "basics" and "ratings" dump lines into a
typed title catalog and runs catalog analytics (per-year counts and rankings,
genre recommendations, dump-quality reports, exports) as Spark DataFrame plans.

Layout:
    sources    reading dump tables, raw TSV files and the catalog; writing sinks
    functions  column expressions: parsing, typing, predicates, rendering
    operators  reusable table operators: ranking, joins, grouping, graphs
    plans      end-to-end jobs built from the operators
    streaming  Structured Streaming versions of the catalog jobs

Example::

    from cinelake.session import build_session
    from cinelake.plans import catalog, movies
    from cinelake.sources.text import read_basics_tsv, read_ratings_tsv

    spark = build_session()
    cat = catalog.build_catalog(read_basics_tsv(spark, "dumps/basics/"),
                                read_ratings_tsv(spark, "dumps/ratings/"))
    catalog.write_catalog(cat, "lake/catalog")
    movies.top_rated_per_year(spark.read.parquet("lake/catalog"), k=10).show()
"""

__version__ = "0.1.0"
