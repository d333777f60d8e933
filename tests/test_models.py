"""Models and estimates: held-out accuracy, exact fits on made-up series, error bounds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from issuemart.plans import audit as U
from issuemart.plans import models as MO


def _split(df):
    bucket = F.abs(F.xxhash64("NaturalKey")) % 5
    return df.where(bucket != 0), df.where(bucket == 0)


def test_type_classifier_learns_text_signal_on_held_out_rows(spark):
    # Made-up issue texts whose words carry the type, mixed with shared filler words.
    import random

    rng = random.Random(4)
    cues = {"incident": ["outage", "downtime", "paged"], "issue": ["defect", "bug", "regression"],
            "risk_event": ["exposure", "control", "breach"]}
    filler = ["ledger", "vendor", "report", "review", "batch", "customer", "data", "close"]
    rows = []
    for i in range(600):
        label = rng.choice(sorted(cues))
        words = rng.sample(filler, 4) + [rng.choice(cues[label])]
        rows.append((f"m{i:04d}", label, " ".join(rng.sample(words, len(words))), "P1", "1", "none", label))
    df = spark.createDataFrame(rows, "NaturalKey string, Type string, text string, priority string, band string, "
                                     "escalated string, type_label string")
    train, test = _split(df)
    model = MO.type_classifier_pipeline().fit(train)
    assert model.stages[-1].numFeatures <= len(filler) + 9 + 6  # no weights for buckets without a word
    scored = model.transform(test)
    accuracy = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert accuracy > 0.9


def test_type_classifier_learns_from_attributes_when_all_texts_are_equal(spark):
    rows = [(str(i), "same words", "P1" if i % 2 else "P2", "1", "none", "issue" if i % 2 else "incident") for i in range(40)]
    df = spark.createDataFrame(rows, "NaturalKey string, text string, priority string, band string, escalated string, type_label string")
    scored = MO.type_classifier_pipeline().fit(df).transform(df)
    assert scored.where("prediction <> label").count() == 0


def test_type_classifier_scores_every_current_issue(spark, sf001):
    out = MO.issue_type_classifier(spark, sf001)
    rows = out.collect()
    assert len(rows) == out.select("IssueId").distinct().count()
    assert {r["predicted_type"] for r in rows} <= set(MO.VALID_TYPES)


def test_resolution_model_not_worse_than_mean_on_held_out_rows(spark, sf001):
    rows = MO.resolved_training_rows(MO._numeric(MO.issue_features(spark, sf001)))
    train, test = _split(rows)
    model = MO.resolution_time_pipeline().fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    mae = scored.select(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    baseline = test.select(F.avg(F.abs(F.lit(mean) - F.col("label")))).first()[0]
    assert mae <= baseline * 1.05


def test_linear_forecast_extends_an_exact_line(spark):
    start = dt.date(2025, 1, 1)
    series = spark.createDataFrame([(start + dt.timedelta(days=i), 100 + 3 * i) for i in range(120)],
                                   "Date date, backlog long")
    out = {r["ahead"]: r["forecast"] for r in MO.linear_forecast(series, "Date", "backlog", 90, 5).collect()}
    assert out == {k: 100 + 3 * (119 + k) for k in range(1, 6)}


def test_spike_hour_is_flagged(spark):
    base = dt.datetime(2025, 1, 1)
    rows = []
    for h in range(24 * 30):
        for j in range(3):
            rows.append((h * 10 + j, "commented", base + dt.timedelta(hours=h, minutes=j)))
    spike = base + dt.timedelta(days=12, hours=5)
    rows += [(10**6 + j, "commented", spike + dt.timedelta(seconds=j)) for j in range(60)]
    events = spark.createDataFrame(rows, "event_seq long, event string, event_time timestamp")
    volume = MO.hourly_volume(events)
    assert volume.count() == 24 * 30
    flagged = MO.score_volume(volume, MO.ANOMALY_SCORE).collect()
    assert [(r["window_start"], r["n"]) for r in flagged] == [(spike, 63)]


def test_approximate_actor_counts_within_bounds(spark, sf001):
    exact = {r["event_date"]: r["actors"] for r in U.daily_active_actors(spark, sf001).collect()}
    approx = {r["event_date"]: r["actors_est"] for r in U.approx_daily_active_actors(spark, sf001).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact if exact[d]]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_approximate_delay_quantiles_within_rank_bounds(spark, sf001):
    ev = U.load_events(spark, sf001).where(F.col("event_time").isNotNull())
    delays = ev.select("event", ((F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6).alias("d"))
    values = {}
    for r in delays.collect():
        values.setdefault(r["event"], []).append(r["d"])
    for row in U.approx_delivery_delay_quantiles(spark, sf001).collect():
        vs = sorted(values[row["event"]])
        n = len(vs)
        assert row["events"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_forecast_jobs_run_on_tables(spark, sf001):
    breach = MO.critical_breach_forecast(spark, sf001).collect()
    assert all(0.0 <= r["breach_probability"] <= 1.0 for r in breach)
    assert len(MO.backlog_forecast(spark, sf001).collect()) == MO.FORECAST_DAYS
    assert os.environ.get("TEST_DATA_DIR")


def test_breach_model_ranks_held_out_rows(spark):
    # Made-up issues: escalated ones with few early comments are the ones that breach.
    import random

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = random.Random(8)
    rows = []
    for i in range(800):
        escalated = rng.random() < 0.5
        comments = rng.randint(0, 6)
        breach = 1.0 if (escalated and comments < 3) or rng.random() < 0.1 else 0.0
        rows.append((f"b{i:04d}", rng.choice(["issue", "incident"]), "true", "false", "P2", "1",
                     "true" if escalated else "none", *[float(rng.randint(0, 3)) for _ in range(5)],
                     float(rng.randint(0, 9)), float(comments), float(rng.randint(0, 20)), breach))
    cols = ["NaturalKey"] + MO.CATEGORICAL + MO.NUMERIC + ["label"]
    df = spark.createDataFrame(rows, cols)
    train, test = _split(df)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(MO.breach_pipeline().fit(train).transform(test))
    assert auc > 0.8
