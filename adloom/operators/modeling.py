"""Click-through model and request forecast built on Spark ML and DataFrames."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom import KEY

CTR_FEATURES = ("app_product", "sdk_version", "oid", "country", "hour_of_day")


def ctr_examples(report: DataFrame) -> DataFrame:
    """Weighted click and no-click examples per report key.

    A key with ``s`` server shows and ``c`` clicks gives a click example of
    weight ``min(c, s)`` and a no-click example of weight ``s - min(c, s)``;
    keys without shows carry no evidence and are left out of training.
    """
    keyed = report.select(
        *KEY, F.hour("event_hour").cast("string").alias("hour_of_day"), "server_show", "server_click"
    ).filter(F.col("server_show") > 0)
    clicks = F.least(F.col("server_click"), F.col("server_show"))
    both = keyed.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), clicks.cast("double").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (F.col("server_show") - clicks).cast("double").alias("weight")),
            )
        ).alias("ex"),
    )
    return both.select(*KEY, "hour_of_day", "ex.label", "ex.weight").filter(F.col("weight") > 0)


def held_out(df: DataFrame, fraction_pct: int = 20) -> F.Column:
    """A fixed, order-independent evaluation split by a hash of the key."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in KEY]), F.lit(100)) < fraction_pct


def fit_ctr_model(examples: DataFrame, reg: float = 0.01, buckets: int = 1 << 16) -> PipelineModel:
    """Hashed features and a weighted logistic regression.

    Every value is hashed to one of ``buckets`` features, so no list of values is
    gathered, however many placement names clients send.
    """
    hasher = FeatureHasher(inputCols=list(CTR_FEATURES), outputCol="features", numFeatures=buckets)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=50)
    return Pipeline(stages=[hasher, lr]).fit(examples)


def score_keys(model: PipelineModel, report: DataFrame) -> DataFrame:
    """Predicted click probability of a show for every report key."""
    keyed = report.select(*KEY, F.hour("event_hour").cast("string").alias("hour_of_day"), "server_show", "server_click")
    scored = model.transform(keyed)
    return scored.select(
        *KEY, "hour_of_day", "server_show", "server_click",
        vector_to_array("probability")[1].alias("predicted_ctr"),
    )


def weighted_log_loss(scored: DataFrame, examples: DataFrame) -> DataFrame:
    """Weighted log loss of predictions on the given examples and of the base rate."""
    joined = examples.join(scored.select(*KEY, "predicted_ctr"), list(KEY))
    p = F.least(F.greatest(F.col("predicted_ctr"), F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)) * F.col("weight")
    base = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    sums = joined.agg(F.sum(loss).alias("_l"), F.sum("weight").alias("_w"), base.alias("_b"))
    return sums.select((F.col("_l") / F.col("_w")).alias("model_log_loss"), F.col("_b").alias("base_rate"))


def click_through_model(report: DataFrame) -> DataFrame:
    """Train on every key with shows and score every key.

    ``held_out`` gives a fixed split for measuring accuracy on keys the model
    has not seen; the job itself learns from all of them.
    """
    model = fit_ctr_model(ctr_examples(report))
    return score_keys(model, report)


def hourly_request_history(requests: DataFrame) -> DataFrame:
    """Requests per placement and hour, from the day of its first request to the newest hour of any placement.

    Hours without a request are zero, so a placement that went quiet counts as quiet.
    """
    counts = requests.groupBy("oid", "event_hour").agg(F.count(F.lit(1)).alias("requests"))
    starts = counts.groupBy("oid").agg(F.date_trunc("day", F.min("event_hour")).alias("_first"))
    newest = counts.select(F.max("event_hour")).scalar()
    grid = starts.select("oid", F.explode(F.sequence("_first", newest, F.expr("INTERVAL 1 HOUR"))).alias("event_hour"))
    return grid.join(counts, ["oid", "event_hour"], "left").select(
        "oid", "event_hour", F.coalesce(F.col("requests"), F.lit(0).cast("long")).alias("requests")
    )


def forecast_next_day(history: DataFrame, decay: float = 0.5) -> DataFrame:
    """Next-day hourly requests per placement: a decayed average of the same hour on past days.

    The forecast day follows the newest day of the whole history and is the same for all
    placements; each gets its 24 hours, zero where no past day has that hour.  The day
    ``k`` days before the newest one weighs ``decay ** k``.
    """
    dated = history.select("oid", F.to_date("event_hour").alias("day"), F.hour("event_hour").alias("hour_of_day"), "requests")
    newest = dated.select(F.max("day")).scalar()
    hours = dated.select("oid").distinct().select("oid", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    aged = dated.select("*", F.pow(F.lit(decay), F.datediff(newest, "day")).alias("_w"))
    fc = aged.groupBy("oid", "hour_of_day").agg(
        (F.sum(F.col("requests") * F.col("_w")) / F.sum("_w")).alias("forecast_requests"),
        F.count(F.lit(1)).alias("history_days"),
    )
    forecast_hour = F.to_timestamp(F.date_add(newest, 1)) + F.make_interval(hours=F.col("hour_of_day"))
    return hours.join(fc, ["oid", "hour_of_day"], "left").select(
        "oid",
        forecast_hour.alias("forecast_hour"),
        "hour_of_day",
        F.coalesce("forecast_requests", F.lit(0.0)).alias("forecast_requests"),
        F.coalesce("history_days", F.lit(0).cast("long")).alias("history_days"),
    )


def forecast_backtest(history: DataFrame, decay: float = 0.5) -> DataFrame:
    """Per placement: error of forecasting its last day from the days before it.

    The forecast for the last day uses only earlier days (``forecast_next_day``
    over them); the baseline repeats the day before at the same hour.  Hours of
    the last day without an earlier same-hour value are not scored.
    """
    dated = history.select("oid", "event_hour", F.to_date("event_hour").alias("_day"), "requests")
    last = dated.groupBy("oid").agg(F.max("_day").alias("_last_day"))
    marked = dated.join(last, "oid")
    past = marked.filter(F.col("_day") < F.col("_last_day")).select("oid", "event_hour", "requests")
    actual = marked.filter(F.col("_day") == F.col("_last_day")).select(
        "oid", F.hour("event_hour").alias("hour_of_day"), F.col("requests").alias("_actual")
    )
    predicted = forecast_next_day(past, decay).select("oid", "hour_of_day", "forecast_requests")
    previous = past.select(
        "oid",
        F.hour("event_hour").alias("hour_of_day"),
        F.to_date("event_hour").alias("_day"),
        F.col("requests").alias("_previous"),
    )
    newest = previous.groupBy("oid", "hour_of_day").agg(F.max_by("_previous", "_day").alias("_previous"))
    scored = actual.join(predicted, ["oid", "hour_of_day"]).join(newest, ["oid", "hour_of_day"])
    return scored.groupBy("oid").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("_actual").alias("mean_requests"),
        F.avg(F.abs(F.col("forecast_requests") - F.col("_actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("_previous") - F.col("_actual"))).alias("previous_day_mae"),
    )


def click_through_accuracy(report: DataFrame) -> DataFrame:
    """Held-out quality of the click-through model: one row.

    The model is fitted without the evaluation keys (``held_out``) and scored
    on them; ``base_log_loss`` is the loss of always predicting the held-out
    click rate, so a useful model stays below it.
    """
    examples = ctr_examples(report)
    model = fit_ctr_model(examples.filter(~held_out(examples)))
    test = examples.filter(held_out(examples))
    losses = weighted_log_loss(score_keys(model, report), test)
    p = F.least(F.greatest(F.col("base_rate"), F.lit(1e-9)), F.lit(1 - 1e-9))
    base = -(p * F.log(p) + (1 - p) * F.log(1 - p))
    shows = test.select(F.sum("weight")).scalar()
    return losses.select("model_log_loss", base.alias("base_log_loss"), "base_rate", shows.alias("held_out_shows"))
