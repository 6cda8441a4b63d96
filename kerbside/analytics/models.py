"""Spark ML models for fare estimation, hourly demand forecasting and zone segmentation."""

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.analytics.demand import compute_demand_by_weather_hour
from kerbside.errors import KerbsideError
from kerbside.functions.sql import literal, literals, to_aliased_columns
from kerbside.functions.times import is_weekend
from kerbside.layers.codes import METER_VENDORS, METERED_RATE
from kerbside.layers.trips import WALL_CLOCK_SECONDS, ZONE_ROLES
from kerbside.schemas import DROPOFF, PICKUP
from kerbside.session import materialize
from kerbside.settings import DEFAULTS, Settings

# Metered trips with a plausible distance, fare and duration.
_IS_METERED = (
    f"vendor_id IN ({literals(METER_VENDORS)}) AND ratecode_id = {METERED_RATE}"
    " AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 500"
    f" AND {WALL_CLOCK_SECONDS} BETWEEN 60 AND 3 * 3600"
)

# Knots, in millimetres, of the piecewise linear rain effect. It is constant beyond the last knot.
_RAIN_KNOTS = (0.25, 0.5, 1.0, 2.0, 4.0)

# Strength of the L2 prior that shrinks demand coefficients towards zero, as a trip pseudo-count.
_PRIOR_TRIPS = 4.0

_REWEIGHT_ITERATIONS = 2
_KMEANS_SEEDS = range(20)


def estimate_fares(
    bronze: DataFrame,
    train_from: datetime,
    predict_from: datetime,
    predict_until: datetime,
) -> DataFrame:
    """Train a fare model on earlier metered trips and return later ones with ``predicted_fare``.

    A metered fare is a base fare plus per-mile and per-minute rates, so the model is linear and
    can be fitted in a single distributed pass over the training data.
    """
    columns = (PICKUP, DROPOFF, *ZONE_ROLES.values(), "trip_distance", "fare_amount")
    assembler = VectorAssembler(
        inputCols=["trip_distance", "minutes"], outputCol="features"
    )

    def build_dataset(start: datetime, end: datetime) -> DataFrame:
        in_period = f"{PICKUP} >= {literal(start)} AND {PICKUP} < {literal(end)}"
        trips = bronze.filter(_IS_METERED).filter(in_period).select(*columns).distinct()
        return assembler.transform(
            trips.select("*", *to_aliased_columns(minutes=f"{WALL_CLOCK_SECONDS} / 60"))
        )

    train_df = materialize(
        build_dataset(train_from, predict_from).select("features", "fare_amount")
    )
    if train_df.isEmpty():
        raise KerbsideError(
            f"no metered trips from {train_from} to {predict_from} to learn from"
        )
    model = LinearRegression(
        labelCol="fare_amount", solver="normal", regParam=1e-6
    ).fit(train_df)
    return model.transform(build_dataset(predict_from, predict_until)).select(
        *columns, *to_aliased_columns(predicted_fare="greatest(prediction, 0)")
    )


def _build_demand_features() -> str:
    """Build a SQL expression for the numeric array of hourly calendar and weather features."""

    def one_hot(index: str, size: int, scale: float = 1.0) -> str:
        return f"transform(sequence(0, {size - 1}), i -> IF(i = {index}, {literal(scale)}, 0))"

    def clip_and_scale(measure: str, low: float, high: float) -> str:
        return f"least(greatest({measure}, {low}), {high}) / {high}"

    weather_features = [
        *(clip_and_scale("rain", 0, knot) for knot in _RAIN_KNOTS),
        f"IF(rain >= 0, 0, {clip_and_scale('precipitation_probability', 0, 100)})",
        clip_and_scale("coalesce(temperature_2m, 10)", -20, 40) + " / 10",
    ]
    feature_arrays = [
        one_hot(f"local_hour + IF({is_weekend('day_of_week')}, 24, 0)", 48),
        one_hot("day_of_week - 1", 7),
        # Scaling down regularizes the hour-of-week features more heavily, so they deviate from
        # the hourly and daily effects above only when the data strongly supports it.
        one_hot("(day_of_week - 1) * 24 + local_hour", 168, scale=0.2),
        f"array({', '.join(weather_features)})",
    ]
    return f"concat({', '.join(feature_arrays)})"


def predict_hourly_demand(
    facts: DataFrame,
    weather: DataFrame,
    predict_from: datetime,
    settings: Settings = DEFAULTS,
    huber_threshold: float = 3.0,
) -> DataFrame:
    """Predict city-wide hourly trips from ``predict_from`` (UTC) on, training on earlier hours.

    Poisson regression makes the effects multiplicative: rain adds more trips to a peak hour than
    to an off-peak one. Huber loss caps the influence of hours whose standardized residual exceeds
    ``huber_threshold``. The model is fitted by iterative reweighting, initialized with the
    hour-of-week medians.
    """
    hourly_demand = materialize(
        compute_demand_by_weather_hour(facts, weather, settings).withColumn(
            "features", array_to_vector(expr(_build_demand_features()))
        )
    )
    train_df = hourly_demand.filter(f"hour_utc < {literal(predict_from)}")
    holdout_df = hourly_demand.filter(f"hour_utc >= {literal(predict_from)}")
    train_trip_count = train_df.selectExpr("sum(trips)").first()[0]
    if not train_trip_count:
        return holdout_df.selectExpr("hour_utc", "trips", "0D AS predicted_trips")
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="trips",
        weightCol="weight",
        predictionCol="predicted_trips",
        regParam=_PRIOR_TRIPS / train_trip_count,
        tol=1e-3,
    )
    scaled_residual = "abs(trips - predicted_trips) / sqrt(predicted_trips + 1)"
    weight = f"1 / greatest({scaled_residual} / {huber_threshold}, 1) AS weight"
    predictions = train_df.selectExpr(
        "*",
        "median(trips) OVER (PARTITION BY day_of_week, local_hour) AS predicted_trips",
    )
    for _ in range(_REWEIGHT_ITERATIONS):
        model = regression.fit(
            materialize(predictions.selectExpr("features", "trips", weight))
        )
        predictions = model.transform(train_df)
    return model.transform(holdout_df).select("hour_utc", "trips", "predicted_trips")


def segment_zones(
    facts: DataFrame, num_segments: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster pickup zones by their hour-of-day trip distribution using k-means."""
    hourly_counts = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    zone_profiles = materialize(
        facts.select(
            *to_aliased_columns(
                location_id="pickup_location_id", hour=f"hour({PICKUP})"
            )
        )
        .groupBy("location_id")
        .agg(*to_aliased_columns(trips="count(*)", by_hour=f"array({hourly_counts})"))
        .filter(f"trips >= {min_trips:d}")
        .select(
            "*",
            *to_aliased_columns(profile="transform(by_hour, count -> count / trips)"),
        )
        .withColumn("features", array_to_vector("profile"))
        # A single sorted partition makes the result reproducible on any Spark cluster. It is
        # cheap because there is only one row per zone.
        .repartition(1)
        .sortWithinPartitions("location_id")
    )
    num_segments = min(num_segments, zone_profiles.select("profile").distinct().count())
    if num_segments > 1:
        model = _fit_kmeans(zone_profiles, num_segments)
        centroids = (
            f"array({literals(centroid.tolist())})"
            for centroid in model.clusterCenters()
        )
        assignments, centroid = (
            model.transform(zone_profiles),
            f"array({', '.join(centroids)})[segment]",
        )
    else:
        assignments, centroid = zone_profiles.selectExpr("*", "0 AS segment"), "profile"
    squared_diffs = (
        f"zip_with(profile, {centroid}, (share, mean) -> pow(share - mean, 2))"
    )
    return assignments.selectExpr(
        "location_id",
        "trips",
        "CAST(array_position(by_hour, array_max(by_hour)) - 1 AS int) AS peak_hour",
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def _fit_kmeans(zone_profiles: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for seed in _KMEANS_SEEDS:
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", seed=seed, tol=0.0, maxIter=1_000
        )
        model = kmeans.fit(zone_profiles)
        if all(model.summary.clusterSizes):
            return model
    raise KerbsideError(f"could not split the zones into {num_segments} segments")
