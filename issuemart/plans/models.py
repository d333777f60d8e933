"""Predictive jobs over the issue fact: resolution time, issue type, critical breaches,
backlog forecast and audit volume anomalies.

Models are Spark ML pipelines trained and applied on the cluster (no rows are collected
to the driver). Features are built per current record with column expressions; the
label and the rows to score are chosen from the issue fact.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (
    HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VarianceThresholdSelector, VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.functions import columns as C
from issuemart.functions.timestamps import normalize_timestamp
from issuemart.plans import analytics as A
from issuemart.plans import audit as U
from issuemart.plans import issues as I
from issuemart.session import checkpoint_dir

SEED = 7
EARLY_DAYS = 7
CATEGORICAL = ["type_cat", "impacts", "external", "priority", "band", "escalated"]
NUMERIC = ["OwnerCount", "contributors_n", "departments_n", "attachments_n", "tags_n", "early_events",
           "early_comments", "days_to_identify"]
VALID_TYPES = ["issue", "incident", "risk_event"]

_FEATURE_COLUMNS = I.FACT_COLUMNS + ["contributors", "departments", "attachments", "tags", "CustomAttributeData",
                                     "Details"]


def _flag_text(c) -> F.Column:
    return F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false")).otherwise(F.lit("unknown"))


def issue_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current issue: fact columns plus model features.

    Early events are those within ``EARLY_DAYS`` of identification, counted inside each
    record's own events array.
    """
    cur = I.load_current(spark, tables_dir, _FEATURE_COLUMNS)
    identified = normalize_timestamp("DateIdentified")
    horizon = identified + F.expr(f"INTERVAL {EARLY_DAYS} DAYS")
    early = F.filter("events", lambda e: normalize_timestamp(e["timestamp"]) <= horizon)
    extra = {
        "contributors_n": C.element_count("contributors"),
        "departments_n": C.element_count("departments"),
        "attachments_n": C.element_count("attachments"),
        "tags_n": C.element_count("tags"),
        "early_events": F.coalesce(F.size(early), F.lit(0)),
        "early_comments": F.coalesce(F.size(F.filter(early, lambda e: e["event"] == "commented")), F.lit(0)),
        "priority": F.coalesce(F.col("CustomAttributeData")["priority"], F.lit("none")),
        "band": F.coalesce(F.col("CustomAttributeData")["band"], F.lit("none")),
        "escalated": F.coalesce(F.col("CustomAttributeData")["escalated"], F.lit("none")),
        "raw_title": F.coalesce(F.col("Title"), F.lit("")),
        "details": F.coalesce(F.col("Details"), F.lit("")),
    }
    facts = I.issue_facts(cur.withColumns(extra), keep=list(extra)).drop("_modifier")
    return facts.select(
        "*",
        _flag_text("ImpactsCustomer").alias("impacts"),
        _flag_text("IsExternalIssue").alias("external"),
        F.coalesce(F.datediff("IdentifiedDate", "OccurredDate"), F.lit(0)).alias("days_to_identify"),
    ).withColumn("type_cat", F.coalesce("Type", F.lit("unknown")))


def staged_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue features written once to the reliable checkpoint folder.

    Fitting a pipeline reads its input many times (indexers, IDF, boosting rounds);
    reading the materialised features keeps the reduction of all deliveries to a
    single run.
    """
    checkpoint_dir(spark)
    return _numeric(issue_features(spark, tables_dir)).checkpoint(eager=True)


def _tabular_stages(extra_numeric: list[str] | None = None):
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORICAL], outputCols=[c + "_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[c + "_oh" for c in CATEGORICAL] + NUMERIC + (extra_numeric or []), outputCol="features"
    )
    return indexers + [encoder, assembler]


def _numeric(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in NUMERIC + (extra or [])})


# ---------------------------------------------------------------- resolution time


def resolved_training_rows(features: DataFrame) -> DataFrame:
    """Closed issues with both identified and resolution dates, labelled by DaysToResolve."""
    return features.where(
        (F.col("CurrentStatus") == C.CLOSED) & F.col("IdentifiedDate").isNotNull() & F.col("ResolutionDate").isNotNull()
    ).withColumn("label", F.col("DaysToResolve").cast("double"))


def resolution_time_pipeline() -> Pipeline:
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=SEED)
    return Pipeline(stages=_tabular_stages() + [gbt])


def resolution_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days to resolve for each open issue, from a model trained on closed ones."""
    features = staged_features(spark, tables_dir)
    model = resolution_time_pipeline().fit(resolved_training_rows(features))
    scored = model.transform(features.where("IsOpen"))
    return scored.select(
        F.col("NaturalKey").alias("IssueId"),
        "Type",
        "IdentifiedDate",
        F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted_days_to_resolve"),
    )


# ---------------------------------------------------------------- issue type


def type_classifier_pipeline(word_buckets: int = 1 << 18) -> Pipeline:
    """Words are hashed into ``word_buckets`` columns; a larger vocabulary wants more of them.

    Columns that are the same in all examples, such as buckets without a word, would get the weight
    0. They are left out before the regression, whose every step sends all weights to each task and back.
    """
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=word_buckets)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    label = StringIndexer(inputCol="type_label", outputCol="label", stringOrderType="alphabetAsc",
                          handleInvalid="keep")
    used = VarianceThresholdSelector(featuresCol="tfidf", outputCol="words", varianceThreshold=0.0)
    assembler = VectorAssembler(inputCols=["words", "priority_oh", "band_oh", "escalated_oh"], outputCol="features")
    cats = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in ["priority", "band", "escalated"]]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in ["priority", "band", "escalated"]],
                            outputCols=[c + "_oh" for c in ["priority", "band", "escalated"]], handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01,
                            family="multinomial")
    return Pipeline(stages=[tokens, tf, idf, label] + cats + [encoder, used, assembler, lr])


def type_examples(features: DataFrame) -> DataFrame:
    """Text of title (without its number) and details; ``type_label`` is the normalised type
    (lower-cased, trimmed) when it is one of the known types, else null."""
    normalised = F.lower(F.trim("Type"))
    return features.select(
        "NaturalKey",
        "Type",
        "priority",
        "band",
        "escalated",
        F.concat_ws(" ", A.title_key("raw_title"), F.col("details")).alias("text"),
        F.when(normalised.isin(*VALID_TYPES), normalised).alias("type_label"),
    )


def issue_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted type for every current issue, flagging missing or inconsistent given types."""
    examples = type_examples(staged_features(spark, tables_dir))
    # Each task of a fitting step returns a vector as wide as the word buckets: one task for each core will do.
    known = examples.where(F.col("type_label").isNotNull()).coalesce(spark.sparkContext.defaultParallelism)
    model = type_classifier_pipeline().fit(known)
    labels = model.stages[3].labels
    scored = model.transform(examples)
    names = F.array(*[F.lit(x) for x in labels])
    predicted = F.get(names, F.col("prediction").cast("int"))
    return scored.select(
        F.col("NaturalKey").alias("IssueId"),
        "Type",
        predicted.alias("predicted_type"),
        F.array_max(F.transform(vector_to_array("probability"), lambda p: p)).alias("confidence"),
        (F.col("Type").isNull() | ~F.col("Type").isin(*VALID_TYPES)).alias("needs_review"),
    )


# ---------------------------------------------------------------- critical breaches


BREACH_DAYS = 30


def breach_rows(features: DataFrame) -> DataFrame:
    """Issues whose 30-day window has passed, labelled 1 when they were not closed within it."""
    span = F.col("IssueAgeDays")
    closed_in_time = (
        (F.col("CurrentStatus") == C.CLOSED)
        & F.col("ResolutionDate").isNotNull()
        & (F.datediff("ResolutionDate", "IdentifiedDate") <= BREACH_DAYS)
    )
    return features.where(F.col("IdentifiedDate").isNotNull() & (span > BREACH_DAYS)).withColumn(
        "label", F.when(closed_in_time, 0.0).otherwise(1.0)
    )


def breach_pipeline() -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=_tabular_stages() + [lr])


def critical_breach_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each open issue not yet critical passes 30 days without closing."""
    features = staged_features(spark, tables_dir)
    model = breach_pipeline().fit(breach_rows(features))
    candidates = features.where(
        F.col("IsOpen") & F.col("IdentifiedDate").isNotNull() & (F.col("AgeBucket") != C.BUCKET_CRITICAL)
    )
    scored = model.transform(candidates)
    return scored.select(
        F.col("NaturalKey").alias("IssueId"),
        "IssueAgeDays",
        (F.lit(BREACH_DAYS + 1) - F.col("IssueAgeDays")).alias("days_until_critical"),
        vector_to_array("probability")[1].alias("breach_probability"),
    )


# ---------------------------------------------------------------- backlog forecast


FORECAST_DAYS = 28
FIT_DAYS = 90


def linear_forecast(series: DataFrame, date_col: str, value_col: str, fit_days: int, horizon: int) -> DataFrame:
    """Least-squares line through the last ``fit_days`` points, projected ``horizon`` days.

    The fit is one aggregation (sums of x, y, xy, xx), so it costs one pass over the
    series; the projection is a calendar of ``horizon`` rows.
    """
    last = series.agg(F.max(date_col).alias("_last"))
    recent = series.crossJoin(F.broadcast(last)).where(F.datediff("_last", date_col) < fit_days)
    x = F.datediff(date_col, "_last").cast("double")
    y = F.col(value_col).cast("double")
    fit = recent.agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.first("_last").alias("_last"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    line = fit.select("_last", slope.alias("slope"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"))
    days = line.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    return days.select(
        F.date_add("_last", F.col("ahead")).alias(date_col),
        "ahead",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("ahead")).alias("forecast"),
        "slope",
    )


def backlog_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily backlog for the next four weeks, extrapolating the last 90 days' trend."""
    trend = A.backlog_trend(spark, tables_dir)
    out = linear_forecast(trend, "Date", "backlog", FIT_DAYS, FORECAST_DAYS)
    return out.select("Date", F.col("ahead").alias("days_ahead"), F.col("forecast").alias("forecast_backlog"),
                      F.col("slope").alias("daily_trend"))


# ---------------------------------------------------------------- audit volume anomalies


ANOMALY_SCORE = 4.0


def hourly_volume(events: DataFrame) -> DataFrame:
    """Event counts per (UTC hour, event name), including hours without events.

    Each name's active span (first to last hour) is expanded to one row per hour, so the
    grid grows with time and the number of names, not with the number of events.
    """
    timed = events.where(F.col("event_time").isNotNull()).withColumn("hour", F.date_trunc("hour", "event_time"))
    counts = timed.groupBy("hour", "event").agg(F.count(F.lit(1)).alias("n"))
    spans = counts.groupBy("event").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = spans.select("event", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(counts, ["hour", "event"], "left").fillna(0, subset=["n"])


def event_volume_anomalies(spark: SparkSession, tables_dir: str, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Hours whose event count per name departs sharply from that name's usual count at the
    same hour of day (robust score: distance from the median in units of the median
    absolute deviation)."""
    return score_volume(hourly_volume(U.load_events(spark, tables_dir)), threshold)


def score_volume(hourly: DataFrame, threshold: float) -> DataFrame:
    """Flag (hour, event) counts whose robust score against the same hour of day is high."""
    volume = hourly.withColumn("hour_of_day", F.hour("hour"))
    keys = ["event", "hour_of_day"]
    median = volume.groupBy(*keys).agg(F.percentile("n", 0.5).alias("expected"))
    spread = volume.join(median, keys).groupBy(*keys).agg(
        F.percentile(F.abs(F.col("n") - F.col("expected")), 0.5).alias("mad"), F.first("expected").alias("expected")
    )
    scored = volume.join(spread, keys).withColumn(
        "score", (F.col("n") - F.col("expected")) / (F.lit(1.4826) * F.greatest(F.col("mad"), F.lit(0.5)))
    )
    return scored.where(F.abs("score") >= threshold).select(
        F.col("hour").alias("window_start"), "event", "n", "expected", "score",
    )

