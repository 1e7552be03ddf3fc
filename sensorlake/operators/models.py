"""Fitted models over Silver: device clusters, battery and CO2 forecasts, anomaly scores
and robust baselines.

Every fit is a set of Spark aggregates (or Spark ML's distributed k-means); only model
parameters — a handful of numbers per device, room or the whole table — come back to
the driver, never readings.
"""

from __future__ import annotations

import uuid
from itertools import count

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import stage

DAY_SECONDS = 86_400.0
MEASURE_COLUMNS = ("temperature", "humidity", "co2", "battery")


# --- device profile clusters ------------------------------------------------------------

def device_hour_profiles(silver: DataFrame) -> DataFrame:
    """Per device: mean temperature and CO2 for each hour of the day (48 features).

    Hours a device never reported take the device's overall mean, so a sparse device is
    not pulled toward zero.
    """
    by_hour = silver.groupBy("device_id", F.hour("timestamp").alias("h")).agg(
        F.avg("temperature").alias("t"), F.avg("co2").alias("c"), F.count(F.lit(1)).alias("n"),
    )
    wide = by_hour.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("h", F.struct("t", "c")))).alias("_m"),
        (F.sum(F.col("t") * F.col("n")) / F.sum("n")).alias("mean_temperature"),
        (F.sum(F.col("c") * F.col("n")) / F.sum("n")).alias("mean_co2"),
        F.sum("n").alias("readings"),
    )
    cols = []
    for h in range(24):
        cols.append(F.coalesce(F.col("_m")[h]["t"], F.col("mean_temperature")).alias(f"t{h:02d}"))
    for h in range(24):
        cols.append(F.coalesce(F.col("_m")[h]["c"], F.col("mean_co2")).alias(f"c{h:02d}"))
    return wide.select("device_id", "readings", "mean_temperature", "mean_co2", *cols)


def device_profile_clusters(silver: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster devices by their standardised daily temperature and CO2 profiles (k-means).

    Returns one row per device: its cluster, its distance to the cluster centre in
    standard units, the cluster's size and the device's overall means.
    """
    spark = silver.sparkSession
    # Read by the scaler fit, the count, every k-means pass and the final assignment, so
    # the rows (one per device) are written once rather than built from Silver each time.
    profiles = stage(spark, device_hour_profiles(silver), "device_profiles")
    features = [f"t{h:02d}" for h in range(24)] + [f"c{h:02d}" for h in range(24)]
    vec = VectorAssembler(inputCols=features, outputCol="_raw").transform(profiles)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    n_devices = profiles.count()
    clusters = max(1, min(k, n_devices))
    model = KMeans(k=clusters, seed=seed, featuresCol="_x", predictionCol="cluster", maxIter=50).fit(scaled)
    centres = model.clusterCenters()
    centre_df = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster INT, centre ARRAY<DOUBLE>",
    )
    assigned = model.transform(scaled).select(
        "device_id", "readings", "mean_temperature", "mean_co2", F.col("cluster").cast("int").alias("cluster"),
        vector_to_array(F.col("_x")).alias("_xa"),
    )
    with_centre = assigned.join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(F.aggregate(
        F.zip_with("_xa", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x,
    ))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))  # at most k rows
    return with_centre.join(F.broadcast(sizes), "cluster").select(
        "device_id", "cluster", dist.alias("distance"), "readings", "mean_temperature", "mean_co2", "cluster_size",
    )


# --- battery depletion ----------------------------------------------------------------------

def battery_depletion_forecast(silver: DataFrame, swaps: DataFrame, low: float = 20.0,
                               min_readings: int = 10) -> DataFrame:
    """Straight-line battery fit per device since its latest swap, and when it hits ``low``.

    The fit uses Spark's streaming covariance and variance aggregates (numerically stable
    under map-side merging); t is in days.  ``predicted_low_at`` is null for a flat or
    rising line, or one that reaches ``low`` outside the representable calendar.
    """
    latest = swaps.groupBy("device_id").agg(
        F.max(F.struct("after_at", "after_event_id")).alias("_s")
    )
    seg = (
        silver.select("device_id", "event_id", "timestamp", "battery")
        .join(latest, "device_id", "left")
        .where(F.col("_s").isNull() | (F.struct("timestamp", "event_id") >= F.col("_s")))
        .withColumn("_t", F.unix_micros("timestamp") / F.lit(DAY_SECONDS * 1e6))
        .withColumn("_y", F.col("battery").cast("double"))
    )
    fit = seg.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings_used"),
        F.covar_pop("_t", "_y").alias("_cov"),
        F.var_pop("_t").alias("_var"),
        F.avg("_t").alias("_mt"),
        F.avg("_y").alias("_my"),
        F.max("_t").alias("_last_t"),
    ).where((F.col("readings_used") >= min_readings) & (F.col("_var") > 0))
    slope = F.col("_cov") / F.col("_var")
    fitted = fit.select(
        "device_id", "readings_used", slope.alias("slope_per_day"),
        (F.col("_my") + slope * (F.col("_last_t") - F.col("_mt"))).alias("fitted_now"),
        F.when(slope < 0, F.col("_mt") + (F.lit(low) - F.col("_my")) / slope).alias("_low_t"),
    )
    # Keep the crossing inside years 0001-9999 so the timestamp is representable.
    low_seconds = F.col("_low_t") * F.lit(DAY_SECONDS)
    in_range = (low_seconds > -62_135_596_800.0) & (low_seconds < 253_402_300_799.0)
    return fitted.select(
        "device_id", "readings_used", "slope_per_day", "fitted_now",
        F.when(in_range, F.timestamp_micros(F.round(low_seconds * 1e6).cast("long"))).alias("predicted_low_at"),
    )


# --- next-hour CO2 per room -------------------------------------------------------------------

def co2_next_hour_forecast(room_hours: DataFrame, history_hours: int = 6) -> DataFrame:
    """Forecast each room's mean CO2 for the hour after its latest hour.

    ``room_hours`` holds one row per room and hour (``room_code``, ``hour_start``
    timestamp, ``avg_co2``).  The forecast is a least-squares line through the room's
    hourly means within the ``history_hours`` hours ending at its latest hour, evaluated
    one hour later; with a single hour in that span it is that hour's mean.  The
    forecast is clipped at zero.
    """
    latest = Window.partitionBy("room_code")
    hrs = room_hours.select(
        "room_code", "avg_co2",
        (F.unix_seconds("hour_start") / F.lit(3600.0)).alias("_x"),
    ).withColumn("_last_x", F.max("_x").over(latest))
    recent = hrs.where(F.col("_x") > F.col("_last_x") - F.lit(float(history_hours)))
    fit = recent.groupBy("room_code").agg(
        F.count(F.lit(1)).alias("history_hours"),
        F.covar_pop("_x", "avg_co2").alias("_cov"),
        F.var_pop("_x").alias("_var"),
        F.avg("_x").alias("_mx"),
        F.avg("avg_co2").alias("_my"),
        F.max("_last_x").alias("_last_x"),
        F.max_by("avg_co2", "_x").alias("last_mean_co2"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    next_x = F.col("_last_x") + 1
    forecast = F.greatest(F.lit(0.0), F.col("_my") + slope * (next_x - F.col("_mx")))
    return fit.select(
        "room_code",
        F.timestamp_seconds((F.col("_last_x") * 3600).cast("long")).alias("last_hour"),
        F.timestamp_seconds((next_x * 3600).cast("long")).alias("forecast_hour"),
        "history_hours", "last_mean_co2",
        slope.alias("trend_per_hour"),
        forecast.alias("forecast_co2"),
    )


# --- reading anomaly score ---------------------------------------------------------------------

def gaussian_model(silver: DataFrame, cols: tuple[str, ...] = MEASURE_COLUMNS) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and population covariance matrix of ``cols`` over all rows, in one pass."""
    aggs = [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    row = silver.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs).first()
    mean = np.array([row[f"m_{c}"] or 0.0 for c in cols], dtype=float)
    cov = np.zeros((len(cols), len(cols)))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], start=i):
            cov[i, j] = cov[j, i] = row[f"c_{a}_{b}"] or 0.0
    return mean, cov


def reading_anomaly_score(silver: DataFrame, cols: tuple[str, ...] = MEASURE_COLUMNS,
                          tail: float = 1e-3) -> DataFrame:
    """Mahalanobis distance of each reading's measures from the fitted Gaussian of all readings.

    ``score`` is the squared distance; ``tail_probability`` is the chance of a score at
    least that large under the model (chi-square with one degree per measure);
    ``unusual`` marks readings below ``tail``.  ``top_measure`` names the measure with the
    largest standardised deviation, to explain the score.  The model is fitted in one
    aggregate pass; scoring is a plain projection, so it stays in generated code.
    """
    mean, cov = gaussian_model(silver, cols)
    inv = np.linalg.pinv(cov)
    centred = [F.col(c).cast("double") - F.lit(float(mean[i])) for i, c in enumerate(cols)]
    score = None
    for i in range(len(cols)):
        for j in range(len(cols)):
            if inv[i, j] == 0.0:
                continue
            term = centred[i] * centred[j] * F.lit(float(inv[i, j]))
            score = term if score is None else score + term
    score = F.greatest(F.lit(0.0), score if score is not None else F.lit(0.0))
    sd = np.sqrt(np.diag(cov))
    z = {c: F.abs(centred[i]) / F.lit(float(sd[i])) if sd[i] > 0 else F.lit(0.0) for i, c in enumerate(cols)}
    top_measure = F.greatest(*[F.struct(z[c].alias("z"), F.lit(c).alias("m")) for c in cols])["m"]
    scored = silver.select(
        "event_id", "device_id", "timestamp", *cols, score.alias("score"), top_measure.alias("top_measure"),
    )
    return scored.withColumn("tail_probability", _chi2_sf(F.col("score"), len(cols))).withColumn(
        "unusual", F.col("tail_probability") < F.lit(tail)
    )


def _chi2_sf(x: Column, dof: int) -> Column:
    """Survival function of the chi-square distribution for an even number of degrees."""
    if dof % 2:
        raise ValueError("closed form needs an even number of degrees of freedom")
    half = x / 2
    term = F.lit(1.0)
    total = F.lit(1.0)
    for k in range(1, dof // 2):
        term = term * half / F.lit(float(k))
        total = total + term
    return F.exp(-half) * total


# --- robust baseline by iterated trimming -------------------------------------------------------

def robust_baseline(spark: SparkSession, silver: DataFrame, work_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Per device: trim temperatures beyond ``sigmas`` population deviations until none go.

    Each round's kept set is the values inside an interval that only narrows, so a
    device's state is one row (``lo``, ``hi``, last count).  Every pass aggregates the
    kept values of the devices still trimming (a join with their interval, then a
    map-side combined count, mean and deviation) and narrows the intervals.  A device
    is done when a pass keeps as many values as the one before: the round that set its
    interval dropped nothing.  The values are written once to ``work_dir``; each pass's
    state is written there too, so no pass recomputes an earlier one.
    """
    values_path = f"{work_dir}/values"
    silver.select("device_id", F.col("temperature").cast("double").alias("v")).where(
        F.col("v").isNotNull()
    ).write.mode("overwrite").parquet(values_path)
    values = spark.read.parquet(values_path)

    def stats(kept: DataFrame) -> DataFrame:
        return kept.groupBy("device_id").agg(
            F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev"),
        )

    def narrowed(s: DataFrame, lo: Column, hi: Column) -> tuple[Column, Column]:
        # A zero deviation drops nothing (the mean of equal values may round off them).
        moves = F.col("stddev") > 0
        new_lo = F.when(moves, F.greatest(lo, F.col("mean") - sigmas * F.col("stddev"))).otherwise(lo)
        new_hi = F.when(moves, F.least(hi, F.col("mean") + sigmas * F.col("stddev"))).otherwise(hi)
        return new_lo, new_hi

    first = stats(values)
    lo, hi = narrowed(first, F.lit(float("-inf")), F.lit(float("inf")))
    state = first.select(
        "device_id", F.lit(1).alias("iterations"), F.col("n").alias("prev_n"), "mean", "stddev",
        lo.alias("lo"), hi.alias("hi"), F.lit(False).alias("done"),
    )
    done_parts: list[str] = []
    for round_no in count(1):  # every pass drops a value or ends a device
        tag = f"{round_no}-{uuid.uuid4().hex[:8]}"
        path = f"{work_dir}/state-{tag}"
        state.write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
        finished = f"{work_dir}/done-{tag}"
        state.where("done").write.mode("overwrite").parquet(finished)
        done_parts.append(finished)
        active = state.where(~F.col("done"))
        if active.isEmpty():
            break
        bounds = active.select("device_id", "iterations", "prev_n", "lo", "hi")
        kept = values.join(bounds, "device_id").where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        s = stats(kept.select("device_id", "v")).join(bounds, "device_id")
        unchanged = F.col("n") == F.col("prev_n")
        new_lo, new_hi = narrowed(s, F.col("lo"), F.col("hi"))
        state = s.select(
            "device_id",
            F.when(unchanged, F.col("iterations")).otherwise(F.col("iterations") + 1).alias("iterations"),
            F.col("n").alias("prev_n"), "mean", "stddev",
            new_lo.alias("lo"), new_hi.alias("hi"), unchanged.alias("done"),
        )
    out = spark.read.parquet(*done_parts)
    return out.select(
        "device_id", F.col("iterations").cast("int").alias("iterations"), F.col("prev_n").alias("kept"),
        "mean", "stddev",
    )


__all__ = [
    "battery_depletion_forecast", "co2_next_hour_forecast", "device_hour_profiles",
    "device_profile_clusters", "gaussian_model", "reading_anomaly_score", "robust_baseline",
]
