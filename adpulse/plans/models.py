"""Forecasts and scores learned from the facts with Spark ML and DataFrame statistics.

Features are built with windows over one campaign's, website's or client's
own history (bounded by the number of days), models are fitted with
``pyspark.ml`` (distributed), and every entity is scored for the period after
its latest data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.plans import marts
from adpulse.plans.history import FeedHistory
from adpulse.session import stored

#: Days of history behind each recent-activity feature.
HISTORY_DAYS = 7
#: Robust z-score above which a campaign-day counts as unusual.
ANOMALY_Z = 3.5


def _trailing(col: str, part: str, order: str, days: int = HISTORY_DAYS) -> F.Column:
    day_no = F.datediff(F.col(order), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(part).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return F.avg(F.col(col).cast("double")).over(w)


def conversion_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day conversions per campaign from its recent history, platform and type.

    A linear model is fitted on campaign-days whose next day is known: the
    target is the next day's conversions, the features are the day's
    conversions and clicks, their trailing means and the campaign's platform
    and type. Each campaign is then scored for the day after its last fact;
    with no training day at all, the forecast is the trailing mean.
    """
    h = FeedHistory(spark, source_dir)
    cmp = h.campaign_dimension.select(F.col("id").alias("campaign_id"), "platform", "type")
    days = h.ad_facts.join(cmp, "campaign_id", "inner").select(
        "campaign_id", "report_date", "conversions", "clicks",
        F.coalesce("platform", F.lit("(none)")).alias("platform"),
        F.coalesce("type", F.lit("(none)")).alias("type"))
    by_campaign = Window.partitionBy("campaign_id").orderBy("report_date")
    feats = stored(days.select(  # read for each stage of the model and for the scores
        "*", _trailing("conversions", "campaign_id", "report_date").alias("conv_mean"),
        _trailing("clicks", "campaign_id", "report_date").alias("click_mean"),
        F.lead("conversions").over(by_campaign).alias("next_conv"),
        F.lead("report_date").over(by_campaign).alias("next_date"),
        F.row_number().over(by_campaign.orderBy(F.desc("report_date"))).alias("recency")))
    train = feats.where(F.col("next_date") == F.date_add("report_date", 1)).withColumn(
        "label", F.col("next_conv").cast("double"))
    latest = feats.where("recency = 1")
    if train.isEmpty():
        scored = latest.withColumn("prediction", F.col("conv_mean"))
    else:
        scored = _regression_pipeline().fit(train).transform(latest)
    return scored.select("campaign_id", "platform", "type",
                         F.date_add("report_date", 1).alias("forecast_date"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_conversions"))


def _regression_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
           for c in ("platform", "type")]
    ohe = OneHotEncoder(inputCols=["platform_ix", "type_ix"], outputCols=["platform_v", "type_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["conversions", "clicks", "conv_mean", "click_mean",
                                     "platform_v", "type_v"], outputCol="features",
                          handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1,
                          elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def incident_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each website's probability of server errors on the day after its latest check.

    Logistic regression on website-days: recent mean load time, mean uptime,
    share of days with errors and the day's errors predict whether the next
    day has errors. When the training days hold only one outcome, the risk
    is that outcome's observed rate.
    """
    h = FeedHistory(spark, source_dir)
    site = marts.site_reliability(h.site_facts, h.client_dimension)
    cl = h.client_dimension.select(F.col("id").alias("client_id"), "website")
    uptime = (h.site_facts.join(cl, "client_id", "inner").groupBy("check_date", "website")
              .agg(F.avg(F.col("uptime_pct").cast("double")).alias("uptime")))
    days = site.join(uptime, [site["check_date"] == uptime["check_date"],
                              site["website"].eqNullSafe(uptime["website"])], "inner").select(
        site["check_date"], F.coalesce(site["website"], F.lit("(none)")).alias("website"),
        "avg_load_time", "total_errors", "uptime")
    by_site = Window.partitionBy("website").orderBy("check_date")
    feats = stored(days.select(  # read for the outcomes, the fit and the scores
        "*", _trailing("avg_load_time", "website", "check_date").alias("load_mean"),
        _trailing("uptime", "website", "check_date").alias("uptime_mean"),
        F.avg((F.col("total_errors") > 0).cast("double")).over(
            Window.partitionBy("website").orderBy(F.datediff("check_date", F.lit("1970-01-01")))
            .rangeBetween(-(HISTORY_DAYS - 1), 0)).alias("error_share"),
        F.lead("total_errors").over(by_site).alias("next_errors"),
        F.lead("check_date").over(by_site).alias("next_date"),
        F.row_number().over(by_site.orderBy(F.desc("check_date"))).alias("recency")))
    train = feats.where(F.col("next_date") == F.date_add("check_date", 1)).withColumn(
        "label", (F.col("next_errors") > 0).cast("double"))
    risk = _probability(train, ["load_mean", "uptime_mean", "error_share", "total_errors"])
    return feats.where("recency = 1").select(
        "website", F.date_add("check_date", 1).alias("score_date"), risk.alias("risk"))


def _probability(train: DataFrame, features: list[str]) -> F.Column:
    """Chance that ``label`` is 1 given the features, by logistic regression.

    When the training rows hold only one outcome, it is that outcome's observed
    rate; without any rows it is null.
    """
    if train.select("label").distinct().count() < 2:
        return F.lit(train.agg(F.avg("label")).first()[0]).cast("double")
    vec = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    # The fitted model holds the session, which cannot be sent to tasks; its numbers can.
    model = Pipeline(stages=[vec, lr]).fit(train).stages[-1]
    logit = F.lit(float(model.intercept))
    for name, weight in zip(features, model.coefficients):
        logit = logit + F.col(name).cast("double") * F.lit(float(weight))
    return 1 / (1 + F.exp(-logit))


def client_churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active client's risk of being missing from the next client snapshot.

    Every accepted snapshot but the last shows who was gone from the next one.
    Learned from are the snapshots a client was listed in so far, its earlier
    departures, and its advertising results and site health until the next
    snapshot. A client without facts in that time counts as one without spend,
    conversions, errors or downtime.
    """
    h = FeedHistory(spark, source_dir)
    so_far = Window.partitionBy("id").orderBy("seq")
    gone = F.col("next_seq").isNull() | (F.col("next_seq") != F.col("seq") + 1)
    away = F.col("prev_seq").isNotNull() & (F.col("prev_seq") != F.col("seq") - 1)
    listed = h.client_rows.select(
        "id", "name", "manager", "snapshot_date", "seq", "is_last", gone.cast("double").alias("label"),
        F.row_number().over(so_far).alias("snapshots"), F.sum(away.cast("int")).over(so_far).alias("departures"))
    # One entry per delivered snapshot: a day belongs to the last one dated on or before it.
    starts = [F.struct(F.lit(r["snapshot_date"]).alias("day"), F.lit(r["seq"]).alias("seq"))
              for r in h.client_sequence.select("snapshot_date", "seq").collect()]
    if not starts:
        return listed.select("id", "name", "manager", "snapshot_date", F.lit(None).cast("double").alias("risk"))
    current = lambda day: F.array_max(F.transform(
        F.filter(F.array(*starts), lambda s: s["day"] <= F.col(day)), lambda s: s["seq"])).alias("seq")
    owner = h.campaign_dimension.select(F.col("id").alias("campaign_id"), F.col("client_id").alias("id"))
    results = (h.ad_facts.groupBy("campaign_id", current("report_date"))
               .agg(F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions"))
               .join(owner, "campaign_id").groupBy("id", "seq")
               .agg(F.log1p(F.sum("cost").cast("double")).alias("spend"),
                    F.log1p(F.sum("conversions").cast("double")).alias("results")))
    health = h.site_facts.groupBy(F.col("client_id").alias("id"), current("check_date")).agg(
        F.log1p(F.sum("server_errors").cast("double")).alias("errors"),
        (100 - F.avg(F.col("uptime_pct").cast("double"))).alias("downtime"))
    activity = ["spend", "results", "errors", "downtime"]
    rows = (listed.join(results, ["id", "seq"], "left").join(health, ["id", "seq"], "left")
            .fillna(0.0, activity).checkpoint())
    risk = _probability(rows.where(~F.col("is_last")), ["snapshots", "departures", *activity])
    return rows.where("is_last").select("id", "name", "manager", "snapshot_date", risk.alias("risk"))


def client_spend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-month spend per client from a least-squares trend over its monthly spend.

    The slope and intercept come from per-client sums (n, sum x, sum y,
    sum xy, sum x^2), so the fit is one aggregation; a client with a single
    month is forecast at that month's spend. Forecasts are never negative.
    """
    h = FeedHistory(spark, source_dir)
    totals = marts.monthly_campaign_totals(h.ad_facts)
    cmp = h.campaign_dimension.select(F.col("id").alias("campaign_id"), "client_id")
    monthly = (totals.join(cmp, "campaign_id", "inner").where(F.col("client_id").isNotNull())
               .groupBy("client_id", "report_month").agg(F.sum("cost").alias("spend")))
    x = F.months_between("report_month", F.lit("2000-01-01").cast("date")).cast("double")
    y = F.col("spend").cast("double")
    fit = monthly.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.max("report_month").alias("last"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    nxt = F.add_months("last", 1)
    x_next = F.months_between(nxt, F.lit("2000-01-01").cast("date")).cast("double")
    forecast = F.greatest(intercept + slope * x_next, F.lit(0.0))
    return fit.select("client_id", nxt.alias("forecast_month"),
                      F.round(forecast, 2).alias("forecast_spend"),
                      F.col("n").cast("int").alias("months_used"))


def ad_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust z-scores of each campaign-day's clicks, cost and conversions against the campaign's history."""
    return anomaly_scores(FeedHistory(spark, source_dir).ad_facts)


def anomaly_scores(facts: DataFrame) -> DataFrame:
    """Score each row of the advertising fact by its distance from what is usual for its campaign.

    The centre is the campaign's median and the spread its median absolute deviation
    (approximate medians, merged map-side). Where over half of the days are alike, the
    mean absolute deviation takes its place, so that one spike in a steady series stands
    out. The score is the largest absolute z of the three measures, and a day is unusual
    above ``ANOMALY_Z``.
    """
    measures = ["clicks", "cost", "conversions"]
    facts = facts.select("report_date", "campaign_id", *[F.col(m).cast("double").alias(m) for m in measures])
    med = facts.groupBy("campaign_id").agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_med") for m in measures])
    dev = facts.join(med, "campaign_id").select(
        "*", *[F.abs(F.col(m) - F.col(f"{m}_med")).alias(f"{m}_ad") for m in measures])
    spread = dev.groupBy("campaign_id").agg(
        *[F.percentile_approx(f"{m}_ad", 0.5, 1000).alias(f"{m}_mad") for m in measures],
        *[F.avg(f"{m}_ad").alias(f"{m}_mean") for m in measures])
    # Both factors make the spread that of a normal distribution.
    unit = lambda m: F.when(F.col(f"{m}_mad") > 0, 1.4826 * F.col(f"{m}_mad")).otherwise(1.2533 * F.col(f"{m}_mean"))
    scored = dev.join(spread, "campaign_id").select("report_date", "campaign_id", *[
        F.coalesce(F.try_divide(F.col(m) - F.col(f"{m}_med"), unit(m)), F.lit(0.0)).alias(f"{m}_z") for m in measures])
    score = F.greatest(*[F.abs(F.col(f"{m}_z")) for m in measures])
    return scored.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.col("anomaly_score") > F.lit(ANOMALY_Z))
