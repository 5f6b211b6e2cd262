"""Learning jobs over the catalog and the ratings history, with Spark ML.

Training and scoring run as distributed Spark ML stages (JVM side). Rows are
split into training and held-out sets by a hash of the title id, so the split
is repeatable and independent of partitioning. Each job returns its scored
rows; ``*_quality`` functions measure held-out quality against a simple
baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import ClusteringEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import (CountVectorizer, HashingTF, IDF, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import decode_null, distinct_non_empty, is_movie, parse_double, parse_int32, year_or_null
from ..sources import dumps, lake

TRAINING_TITLES = 50_000
"""About how many labelled titles the rating and genre models learn from at most."""


def held_out(c: str = "tconst", share: float = 0.2, seed: int = 17):
    """True for a repeatable ``share`` of rows, chosen by a hash of column ``c``."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(c)), F.lit(1000)).cast("double") / F.lit(1000.0)
    return u < F.lit(share)


def _title_features(catalog: DataFrame) -> DataFrame:
    """Numeric and categorical inputs shared by the catalog models; missing numbers get flags."""
    year = year_or_null("startYear")
    runtime = F.when(F.col("runtimeMinutes") > 0, F.col("runtimeMinutes"))
    return catalog.select(
        "*",
        F.coalesce(F.lower(F.trim("titleType")), F.lit("unknown")).alias("type_key"),
        F.coalesce(year.cast("double"), F.lit(-1.0)).alias("year_f"),
        year.isNull().cast("double").alias("year_missing"),
        F.coalesce(runtime.cast("double"), F.lit(-1.0)).alias("runtime_f"),
        runtime.isNull().cast("double").alias("runtime_missing"),
        F.coalesce(F.col("isAdult").cast("double"), F.lit(0.0)).alias("adult_f"),
        F.coalesce(distinct_non_empty("genres"), F.array().cast("array<string>")).alias("genre_set"))


def rating_model(train: DataFrame, iterations: int = 40) -> PipelineModel:
    """Gradient-boosted trees predicting the rating from type, year, runtime, genres and flag.

    Shallow trees, a small step and a minimum leaf size keep the model near the
    mean rating where the inputs carry little signal.
    """
    stages = [
        StringIndexer(inputCol="type_key", outputCol="type_ix", handleInvalid="keep"),
        CountVectorizer(inputCol="genre_set", outputCol="genre_vec", binary=True, minDF=1.0),
        VectorAssembler(inputCols=["type_ix", "year_f", "year_missing", "runtime_f",
                                   "runtime_missing", "adult_f", "genre_vec"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=iterations, maxDepth=3,
                     stepSize=0.05, minInstancesPerNode=50, seed=7, maxBins=64),
    ]
    return Pipeline(stages=stages).fit(train)


def training_sample(labelled: DataFrame, titles: int = TRAINING_TITLES) -> DataFrame:
    """About ``titles`` rows, drawn by a hash of their ids; all rows if there are fewer."""
    share = min(titles / max(labelled.count(), 1), 1.0)
    return labelled.where(F.pmod(F.xxhash64("tconst", F.lit("train")), F.lit(1_000_000)) < F.lit(share * 1_000_000))


def _rated(catalog: DataFrame) -> DataFrame:
    r = F.col("averageRating")
    return _title_features(catalog).where(r.isNotNull() & ~F.isnan(r) & r.between(1.0, 10.0)) \
        .withColumn("label", r)


def rating_prediction(catalog: DataFrame) -> DataFrame:
    """Predicted ratings of titles without a rating, from a model fit on the rated titles."""
    feats = _title_features(catalog)
    model = rating_model(training_sample(_rated(catalog)))
    unrated = feats.where(F.col("averageRating").isNull())
    scored = model.transform(unrated)
    return scored.select("tconst", "titleType",
                         F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0))
                         .alias("predicted_rating"))


def rating_quality(catalog: DataFrame) -> dict:
    """Held-out RMSE of the rating model and of predicting the training mean."""
    rated = _rated(catalog)
    train, test = rated.where(~held_out()), rated.where(held_out())
    model = rating_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    out = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
                     F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("baseline"),
                     F.count(F.lit(1)).alias("n")).first()
    return out.asDict()


def _genre_inputs(catalog: DataFrame) -> DataFrame:
    return _title_features(catalog).withColumn(
        "title_text", F.lower(F.concat_ws(" ", F.coalesce("primaryTitle", F.lit("")),
                                          F.coalesce("originalTitle", F.lit("")))))


def genre_model(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression of the first genre on title words, type, year, runtime.

    The regularization strength is chosen on a validation split by log loss,
    so the model leans on the genre frequencies when titles carry little signal.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40,
                            family="multinomial")
    stages = [
        RegexTokenizer(inputCol="title_text", outputCol="words", pattern=r"[\p{L}\p{N}]+",
                       gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        StringIndexer(inputCol="type_key", outputCol="type_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=["year_f", "year_missing", "runtime_f", "runtime_missing"],
                        outputCol="num"),
        StandardScaler(inputCol="num", outputCol="num_scaled"),
        VectorAssembler(inputCols=["tfidf", "type_ix", "num_scaled"], outputCol="features"),
        StringIndexer(inputCol="genre", outputCol="label"),
        TrainValidationSplit(
            estimator=lr,
            estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0]).build(),
            evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
            trainRatio=0.8, seed=11),
    ]
    return Pipeline(stages=stages).fit(train)


def _labelled_genres(catalog: DataFrame) -> DataFrame:
    return (_genre_inputs(catalog).where(F.size("genre_set") > F.lit(0))
            .withColumn("genre", F.col("genre_set")[0]))


def _top_genres(model: PipelineModel, scored: DataFrame, k: int) -> DataFrame:
    labels = model.stages[-2].labels
    probs = vector_to_array("probability")
    ranked = F.slice(F.array_sort(
        F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("i"))),
    ), 1, k)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("*", F.transform(ranked, lambda e: F.element_at(names, e["i"] + 1))
                         .alias("suggested_genres"),
                         (-ranked[0]["neg"]).alias("confidence"))


def genre_prediction(catalog: DataFrame, k: int = 3) -> DataFrame:
    """Up to k suggested genres, most probable first, for titles listed without genres."""
    model = genre_model(training_sample(_labelled_genres(catalog)))
    unlabelled = _genre_inputs(catalog).where(
        F.col("genres").isNotNull() & (F.size("genre_set") == F.lit(0)))
    scored = _top_genres(model, model.transform(unlabelled), k)
    return scored.select("tconst", "titleType", "primaryTitle", "suggested_genres", "confidence")


def genre_quality(catalog: DataFrame, k: int = 3) -> dict:
    """Held-out share of titles whose first genre is among the k suggestions, and the same
    share for always suggesting the k most common genres."""
    labelled = _labelled_genres(catalog)
    train, test = labelled.where(~held_out()), labelled.where(held_out())
    model = genre_model(train)
    scored = _top_genres(model, model.transform(test), k)
    common = [r.genre for r in train.groupBy("genre").count()
              .orderBy(F.desc("count"), "genre").limit(k).collect()]
    out = scored.agg(
        F.avg(F.array_contains("suggested_genres", F.col("genre")).cast("double")).alias("model"),
        F.avg(F.col("genre").isin(common).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("n")).first()
    return out.asDict()


def _movie_features(catalog: DataFrame) -> DataFrame:
    r = F.col("averageRating")
    m = _title_features(catalog.where(is_movie("titleType")))
    return m.where(r.isNotNull() & ~F.isnan(r)).select(
        "*", F.log1p(F.greatest(F.coalesce(F.col("numVotes"), F.lit(0)), F.lit(0))
                     .cast("double")).alias("log_votes"))


def movie_clusters(catalog: DataFrame, k: int = 12, seed: int = 5) -> DataFrame:
    """Rated movies grouped by k-means over standardized rating, votes, runtime, year and genres."""
    feats = _movie_features(catalog)
    pipe = Pipeline(stages=[
        CountVectorizer(inputCol="genre_set", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=["averageRating", "log_votes", "runtime_f", "runtime_missing",
                                   "year_f", "year_missing", "genre_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ])
    model = pipe.fit(feats)
    out = model.transform(feats)
    return out.select("tconst", F.col("cluster").cast("long").alias("cluster"), "averageRating",
                      "numVotes", "runtimeMinutes", F.when(F.col("year_missing") == 0, F.col("year_f")).cast("long").alias("year"),
                      "genres")


def cluster_quality(catalog: DataFrame, k: int = 12) -> float:
    """Silhouette of the movie clusters (1 is best, 0 no structure)."""
    feats = _movie_features(catalog)
    pipe = Pipeline(stages=[
        CountVectorizer(inputCol="genre_set", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=["averageRating", "log_votes", "runtime_f", "runtime_missing",
                                   "year_f", "year_missing", "genre_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=5, maxIter=30),
    ])
    out = pipe.fit(feats).transform(feats)
    return ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(out)


def vote_history(ratings: DataFrame) -> DataFrame:
    """Per title and dump, the vote count of the winning line, with lags over earlier dumps."""
    per = dumps.greatest_line(dumps.data_lines(ratings), ["tconst", "dump_date"],
                              ["averageRating", "numVotes"])
    votes = per.select("tconst", "dump_date",
                       parse_int32(decode_null("numVotes")).alias("votes"),
                       parse_double(decode_null("averageRating")).alias("rating"))
    votes = votes.where(F.col("votes") >= F.lit(0))
    w = Window.partitionBy("tconst").orderBy("dump_date")
    lv = F.log1p(F.col("votes").cast("double"))
    out = (votes.withColumn("lv", lv)
                .withColumn("lv1", F.lag("lv", 1).over(w))
                .withColumn("lv2", F.lag("lv", 2).over(w))
                .withColumn("seen", F.row_number().over(w).cast("double"))
                .withColumn("next_lv", F.lead("lv", 1).over(w))
                .withColumn("next_dump", F.lead("dump_date", 1).over(w)))
    return out.select(
        "*",
        F.coalesce(F.col("lv") - F.col("lv1"), F.lit(0.0)).alias("g1"),
        F.coalesce(F.col("lv1") - F.col("lv2"), F.lit(0.0)).alias("g2"),
        F.col("lv1").isNull().cast("double").alias("new_title"),
        F.coalesce(F.when(~F.isnan("rating"), F.col("rating")), F.lit(0.0)).alias("rating_f"))


def vote_model(train: DataFrame) -> PipelineModel:
    """Boosted trees predicting the next dump's log-vote growth from recent growth."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=["lv", "g1", "g2", "seen", "new_title", "rating_f"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=3),
    ]).fit(train)


def popularity_forecast(ratings: DataFrame) -> DataFrame:
    """Each title's forecast vote count at the next dump, from its vote history.

    The model learns log-vote growth between consecutive dumps from every
    title's history and is applied to each title's latest dump. The forecast
    never falls below the last count, as vote counts only grow.
    """
    hist = vote_history(ratings)
    train = hist.where(F.col("next_lv").isNotNull()).withColumn(
        "label", F.col("next_lv") - F.col("lv"))
    model = vote_model(train)
    latest = hist.where(F.col("next_lv").isNull())
    scored = model.transform(latest)
    forecast = F.greatest(F.round(F.expm1(F.col("lv") + F.col("prediction"))).cast("long"),
                          F.col("votes"))
    return scored.select("tconst", F.col("dump_date").alias("last_dump_date"),
                         F.col("votes").alias("last_votes"), forecast.alias("forecast_votes"))


def forecast_quality(ratings: DataFrame) -> dict:
    """Held-out mean absolute log error of the forecast, and of repeating the last count."""
    hist = vote_history(ratings).where(F.col("next_lv").isNotNull()).withColumn(
        "label", F.col("next_lv") - F.col("lv"))
    train, test = hist.where(~held_out()), hist.where(held_out())
    scored = vote_model(train).transform(test)
    out = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
                     F.avg(F.abs(F.col("label"))).alias("baseline"),
                     F.count(F.lit(1)).alias("n")).first()
    return out.asDict()


def rating_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_prediction(lake.read_catalog(spark, root))


def genre_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_prediction(lake.read_catalog(spark, root))


def movie_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_clusters(lake.read_catalog(spark, root))


def popularity_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return popularity_forecast(lake.read_ratings(spark, root))
