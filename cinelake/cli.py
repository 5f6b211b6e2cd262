"""Command line: ``python -m cinelake <command> ...``.

Every command fails with a non-zero exit status when any step fails,
including when its output folder already exists.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import catalog, episodes, exports, history, lines, movies
from .schemas import MOST_VOTED_SCHEMA, MOVIES_PER_YEAR_SCHEMA, SERIES_GUIDE_SCHEMA
from .session import build_session
from .sources.sinks import write_lines, write_parquet
from .sources.text import read_basics_tsv, read_ratings_tsv


def _read_feed(spark: SparkSession, path: str, feed: str, fmt: str):
    if fmt == "tsv":
        return read_basics_tsv(spark, path) if feed == "basics" else read_ratings_tsv(spark, path)
    return spark.read.parquet(path)


def _catalog(spark: SparkSession, path: str, columns=None):
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def cmd_build_catalog(spark, a):
    b = _read_feed(spark, a.basics, "basics", a.format)
    r = _read_feed(spark, a.ratings, "ratings", a.format)
    catalog.write_catalog(catalog.build_catalog(b, r), a.output)


def cmd_movies_per_year(spark, a):
    df = movies.movies_per_year(_catalog(spark, a.input, ["titleType", "startYear"]))
    write_parquet(df, a.output, MOVIES_PER_YEAR_SCHEMA, order_by=["year"])


def cmd_most_voted_per_year(spark, a):
    cols = ["tconst", "titleType", "primaryTitle", "startYear", "numVotes"]
    df = movies.most_voted_per_year(_catalog(spark, a.input, cols))
    write_parquet(df, a.output, MOST_VOTED_SCHEMA, order_by=["year"])


def cmd_top_rated_per_year(spark, a):
    cols = ["tconst", "titleType", "primaryTitle", "startYear", "averageRating"]
    exports.write_top_rated(_catalog(spark, a.input, cols), a.output, a.k)


def cmd_recommendation_report(spark, a):
    cols = ["tconst", "titleType", "primaryTitle", "genres", "averageRating"]
    exports.write_recommendation_report(_catalog(spark, a.input, cols), a.output)


def cmd_to_json(spark, a):
    schemas = {"catalog": exports.CATALOG_SCHEMA, "ranking": exports.TOP_RATED_SCHEMA,
               "series-guide": SERIES_GUIDE_SCHEMA, "file": None}
    exports.parquet_to_json(spark, a.input, a.output, schemas[a.schema], tagged=not a.plain)


def cmd_series_guide(spark, a):
    episodes.write_series_guide(spark.read.parquet(a.episodes), _catalog(spark, a.catalog), a.output)


def cmd_genre_sorted_export(spark, a):
    exports.write_genre_sorted(_catalog(spark, a.input), a.output)


def cmd_catalog_by_year(spark, a):
    exports.write_catalog_by_year(_catalog(spark, a.input), a.output)


def cmd_refresh_catalog(spark, a):
    b = _read_feed(spark, a.basics, "basics", a.format)
    r = _read_feed(spark, a.ratings, "ratings", a.format)
    initial = _catalog(spark, a.initial) if a.initial else None
    version = history.refresh_catalog_store(spark, a.store, b, r, initial)
    print(f"catalog version {version} committed in {a.store}")


def cmd_quarantine(spark, a):
    df = _read_feed(spark, a.input, a.feed, "parquet")
    rules = lines.basics_rules() if a.feed == "basics" else lines.ratings_rules()
    lines.write_validated(df, rules, a.valid_output, a.quarantine_output)


def cmd_stream_catalog(spark, a):
    from .streaming.ingest import catalog_stream
    q = catalog_stream(spark, {"basics": a.basics_landing, "ratings": a.ratings_landing},
                       a.checkpoint, a.output, a.ranking_output, fmt=a.format,
                       available_now=not a.continuous)
    q.awaitTermination()


def cmd_stream_snapshot(spark, a):
    from .streaming.ingest import current_catalog
    catalog.write_catalog(current_catalog(spark, a.log), a.output)


def cmd_compact_log(spark, a):
    from .streaming.ingest import compact
    print(f"compacted through batch {compact(spark, a.log)}")


def lake_jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` of the plan modules, by name."""
    from .plans import analytics, graphs, learn, overview, people, search, similar, typos
    jobs = {}
    for module in (catalog, lines, movies, analytics, history, episodes, exports, graphs, overview, people, search,
                   similar, typos, learn):
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def cmd_run(spark, a):
    df = lake_jobs()[a.job](spark, a.tables)
    if a.format == "json":
        write_lines(exports.plain_json(df), a.output)
    else:
        write_parquet(df, a.output)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cinelake", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name, fn, help_text):
        s = sub.add_parser(name, help=help_text)
        s.set_defaults(fn=fn)
        return s

    s = add("build-catalog", cmd_build_catalog, "join basics and ratings dumps into the catalog")
    s.add_argument("--basics", required=True)
    s.add_argument("--ratings", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", choices=["parquet", "tsv"], default="tsv",
                   help="tsv: raw dump files; parquet: dump-line tables")
    for name, fn, text in [("movies-per-year", cmd_movies_per_year, "movies per release year"),
                           ("most-voted-per-year", cmd_most_voted_per_year, "most-voted movie per year"),
                           ("top-rated-per-year", cmd_top_rated_per_year, "ten best-rated per year"),
                           ("recommendation-report", cmd_recommendation_report,
                            "same-genre recommendations as a text report"),
                           ("genre-sorted-export", cmd_genre_sorted_export,
                            "rated movies, one file per genre, best first"),
                           ("catalog-by-year", cmd_catalog_by_year, "catalog in one folder per start year")]:
        s = add(name, fn, text)
        s.add_argument("--input", required=True)
        s.add_argument("--output", required=True)
        if name == "top-rated-per-year":
            s.add_argument("--k", type=int, default=10)
    s = add("to-json", cmd_to_json, "export a Parquet table as JSON lines")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--schema", choices=["catalog", "ranking", "series-guide", "file"], default="file")
    s.add_argument("--plain", action="store_true", help="untagged values")
    s = add("series-guide", cmd_series_guide, "nested guide of every series' seasons and episodes")
    s.add_argument("--episodes", required=True, help="table of episode dump lines")
    s.add_argument("--catalog", required=True)
    s.add_argument("--output", required=True)
    s = add("refresh-catalog", cmd_refresh_catalog, "upsert the newest dumps into a catalog store")
    s.add_argument("--store", required=True)
    s.add_argument("--basics", required=True)
    s.add_argument("--ratings", required=True)
    s.add_argument("--initial", default=None, help="catalog to start from when the store is empty")
    s.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    s = add("quarantine", cmd_quarantine, "validate dump lines into valid and quarantined tables")
    s.add_argument("--feed", choices=["basics", "ratings"], required=True)
    s.add_argument("--input", required=True)
    s.add_argument("--valid-output", required=True)
    s.add_argument("--quarantine-output", required=True)
    s = add("stream-catalog", cmd_stream_catalog, "keep the catalog current as dump files land")
    s.add_argument("--basics-landing", required=True)
    s.add_argument("--ratings-landing", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--output", required=True, help="the catalog's change log")
    s.add_argument("--ranking-output", default=None)
    s.add_argument("--format", choices=["parquet", "tsv"], default="tsv")
    s.add_argument("--continuous", action="store_true",
                   help="keep running; by default process the landed files and stop")
    s = add("run", cmd_run, "run any job over a lake folder of title tables")
    s.add_argument("job", choices=sorted(lake_jobs()))
    s.add_argument("--tables", required=True,
                   help="folder holding title_basics/title_ratings/title_catalog.parquet")
    s.add_argument("--output", required=True)
    s.add_argument("--format", choices=["parquet", "json"], default="parquet")
    s = add("stream-snapshot", cmd_stream_snapshot, "write the current catalog of a change log")
    s.add_argument("--log", required=True)
    s.add_argument("--output", required=True)
    s = add("compact-log", cmd_compact_log, "fold a catalog change log into one base")
    s.add_argument("--log", required=True)
    return p


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(master=args.master)
    try:
        args.fn(spark, args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
