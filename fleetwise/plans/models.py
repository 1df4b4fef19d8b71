"""Learned models: truck usage profiles, late-delivery and damage risk, cost forecasts.

All models are Spark ML pipelines trained on features built with DataFrame
operations from the fleet tables, so feature building and training scale
out like the reports.  Features are built once and checkpointed, use only what
was known before the predicted period, and models are tested on later periods
than they were trained on.  Each ``*_evaluation`` function scores a model on
held-out rows against a simple baseline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions import labels, times
from fleetwise.operators.dedupe import known_truck_repairs
from fleetwise.plans import fleet, risk
from fleetwise.sources.store import checkpointed
from fleetwise.sources.tables import FleetTables


def _periods(tables: FleetTables, unit: str) -> DataFrame:
    """Every listed truck with every month or quarter from the first reported to the last."""
    first, last = tables.truck_metrics.agg(F.trunc(F.min("metric_month"), unit), F.trunc(F.max("metric_month"), unit)).first()
    step = F.expr(f"INTERVAL {3 if unit == 'quarter' else 1} MONTH")
    return tables.trucks.withColumn("period", F.explode(F.sequence(F.lit(first), F.lit(last), step)))


def _mean_before(asked: DataFrame, history: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean ``value`` of each ``key`` over the months before each ``month`` asked for."""
    earlier = history.select(F.col(key).alias("_key"), "metric_month", value)
    met = asked.select(key, "month").distinct().join(earlier, (F.col(key) == F.col("_key")) & (F.col("metric_month") < F.col("month")))
    return met.groupBy(key, "month").agg(F.avg(value).cast("double").alias(name))


# Truck usage profiles --------------------------------------------------------------

USAGE_FEATURES = ("avg_utilization", "avg_downtime_hours", "avg_maintenance_cost")


def truck_usage_features(trucks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per listed truck: mean utilization, downtime and maintenance cost (null if unknown)."""
    means = fleet.truck_metric_means(metrics)
    return trucks.select("truck_id", "make", "model_year").join(means, "truck_id", "left").select(
        "truck_id",
        "make",
        "model_year",
        F.when(F.col("nu") > 0, F.col("su").cast("double") / F.col("nu")).alias("avg_utilization"),
        F.when(F.col("nd") > 0, F.col("sd").cast("double") / F.col("nd")).alias("avg_downtime_hours"),
        F.when(F.col("nc") > 0, F.col("sc").cast("double") / F.col("nc")).alias("avg_maintenance_cost"),
    )


def truck_usage_clusters(trucks: DataFrame, metrics: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Group trucks into ``k`` usage profiles with k-means on standardized usage features.

    Unknown measures are imputed with the fleet mean (``has_metrics`` marks
    trucks with no metric row at all).  ``profile`` describes each cluster
    against the fleet: high or low use, downtime and cost.
    """
    features = truck_usage_features(trucks, metrics)
    filled = [f"{c}_filled" for c in USAGE_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=list(USAGE_FEATURES), outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    centers = model.stages[-1].clusterCenters()
    # k centers of a few dimensions: a literal array is bounded by k.
    center_array = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    scored = model.transform(features).withColumn("_x", vector_to_array("features"))
    center = F.element_at(center_array, F.col("cluster") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("_x", center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    scored = scored.withColumn("distance_to_center", distance)
    fleet_means = features.agg(*[F.avg(c).alias(f"fleet_{c}") for c in USAGE_FEATURES])
    cluster_means = scored.groupBy("cluster").agg(*[F.avg(f).alias(f"c_{c}") for f, c in zip(filled, USAGE_FEATURES)])
    described = cluster_means.crossJoin(fleet_means).select(
        "cluster",
        F.concat_ws(
            ", ",
            F.when(F.col("c_avg_utilization") >= F.col("fleet_avg_utilization"), "high use").otherwise("low use"),
            F.when(F.col("c_avg_downtime_hours") >= F.col("fleet_avg_downtime_hours"), "high downtime").otherwise(
                "low downtime"
            ),
            F.when(F.col("c_avg_maintenance_cost") >= F.col("fleet_avg_maintenance_cost"), "high cost").otherwise(
                "low cost"
            ),
        ).alias("profile"),
    )
    return scored.join(described, "cluster").select(
        "truck_id",
        "make",
        "model_year",
        *USAGE_FEATURES,
        F.col("avg_utilization").isNotNull().alias("has_metrics"),
        F.col("cluster").cast("int").alias("cluster"),
        "profile",
        "distance_to_center",
    )


# Late delivery classifier -----------------------------------------------------------

DELIVERY_NUMERIC = (
    "tenure_days",
    "driver_on_time_rate",
    "truck_age_days",
    "truck_avg_downtime",
    "route_miles",
)


def delivery_features(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Scored deliveries with what was known in the month before, and the observed outcome.

    The driver's on-time rate and the truck's downtime are means over earlier months
    only.  ``late`` is 1 when the actual time is after the scheduled time, 0 when at
    or before it, and null while the delivery has not happened.
    """
    month = F.trunc(F.to_date("scheduled_datetime"), "month")
    scored = risk.scored_deliveries_with_inputs(tables, as_of).withColumn("month", month)
    rates = _mean_before(scored, tables.driver_metrics, "driver_id", "on_time_delivery_rate", "driver_on_time_rate")
    downtime = _mean_before(scored, tables.truck_metrics, "truck_id", "downtime_hours", "truck_avg_downtime")
    bought = tables.trucks.select("truck_id", "acquisition_date")
    return (
        scored.join(rates, ["driver_id", "month"], "left")
        .join(downtime, ["truck_id", "month"], "left")
        .join(bought, "truck_id", "left")
        .select(
            "event_id",
            "load_id",
            F.col("month").alias("delivery_month"),
            F.hour("scheduled_datetime").alias("hour"),
            F.month("scheduled_datetime").alias("month"),
            F.datediff(F.to_date("scheduled_datetime"), F.col("hire_date")).cast("double").alias("tenure_days"),
            "driver_on_time_rate",
            F.datediff(F.to_date("scheduled_datetime"), F.col("acquisition_date")).cast("double").alias("truck_age_days"),
            "truck_avg_downtime",
            F.col("typical_distance_miles").cast("double").alias("route_miles"),
            F.col("total_risk_score").alias("rule_risk_score"),
            F.when(F.col("actual_datetime").isNull(), F.lit(None).cast("int"))
            .when(F.col("actual_datetime") > F.col("scheduled_datetime"), 1)
            .otherwise(0)
            .alias("late"),
        )
    )


def _late_pipeline() -> Pipeline:
    filled = [f"{c}_f" for c in DELIVERY_NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(DELIVERY_NUMERIC), outputCols=filled, strategy="median"),
            OneHotEncoder(inputCols=["hour", "month"], outputCols=["hour_v", "month_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=filled, outputCol="numeric"),
            StandardScaler(inputCol="numeric", outputCol="numeric_s", withMean=True, withStd=True),
            VectorAssembler(inputCols=["numeric_s", "hour_v", "month_v"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )


def late_delivery_classifier(tables: FleetTables, as_of: str | datetime | None = None, test_months: int = 6) -> DataFrame:
    """Probability that each scored delivery is late, learned from completed deliveries.

    The last ``test_months`` months are held out ('test') and the model is trained on
    those before; every delivery, completed or not, is scored.
    """
    data = checkpointed(delivery_features(tables, as_of))
    last = data.agg(F.max("delivery_month")).first()[0]
    recent = F.col("delivery_month") > F.add_months(F.lit(last), -test_months)
    data = data.withColumns(
        {
            "split": F.when(F.col("late").isNull(), "unlabeled").when(recent, "test").otherwise("train"),
            "label": F.col("late").cast("double"),
        }
    )
    model = _late_pipeline().fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    probability = vector_to_array("probability")[1]
    return scored.select(
        "event_id",
        "load_id",
        "split",
        "late",
        probability.alias("late_probability"),
        (probability >= 0.5).cast("int").alias("predicted_late"),
        "rule_risk_score",
    )


def classifier_evaluation(predictions: DataFrame) -> dict[str, float]:
    """Held-out AUC of the learned probability and of the rule score."""
    test = predictions.filter(F.col("split") == "test").withColumn("label", F.col("late").cast("double"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return {
        "model_auc": evaluator.setRawPredictionCol("late_probability").evaluate(test),
        "rule_auc": evaluator.setRawPredictionCol("rule_risk_score").evaluate(test),
    }


# Maintenance cost forecast --------------------------------------------------------------

FORECAST_FEATURES = (
    "age_months",
    "utilization",
    "downtime",
    "cost",
    "cost_3m",
    "repair_cost",
    "repair_count",
    "repair_cost_12m",
)


def truck_month_panel(tables: FleetTables) -> DataFrame:
    """Every listed truck and month with reported usage and cost (null if unreported) and repairs.

    Restated months are averaged.  Trailing windows hold one truck's months only.
    """
    reported = tables.truck_metrics.groupBy("truck_id", F.col("metric_month").alias("period")).agg(
        F.avg("utilization_rate").cast("double").alias("utilization"),
        F.avg("downtime_hours").cast("double").alias("downtime"),
        F.avg("maintenance_cost").cast("double").alias("cost"),
    )
    repairs = (
        known_truck_repairs(tables.repairs)
        .groupBy("truck_id", F.trunc("maintenance_date", "month").alias("period"))
        .agg(F.count(F.lit(1)).alias("repair_count"), F.sum("total_cost").cast("double").alias("repair_cost"))
    )
    panel = (
        _periods(tables, "month")
        .join(reported, ["truck_id", "period"], "left")
        .join(repairs, ["truck_id", "period"], "left")
        .fillna({"repair_count": 0, "repair_cost": 0.0})
    )
    in_order = Window.partitionBy("truck_id").orderBy("period")
    return panel.select(
        "*",
        F.months_between("period", "acquisition_date").alias("age_months"),
        F.avg("cost").over(in_order.rowsBetween(-2, 0)).alias("cost_3m"),
        F.sum("repair_cost").over(in_order.rowsBetween(-11, 0)).alias("repair_cost_12m"),
        F.lead("cost").over(in_order).alias("next_cost"),
    )


def _forecast_pipeline(seed: int) -> Pipeline:
    filled = [f"{c}_f" for c in FORECAST_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(FORECAST_FEATURES), outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="next_cost", maxIter=40, maxDepth=4, seed=seed),
        ]
    )


def maintenance_cost_forecast(tables: FleetTables, seed: int = 42) -> DataFrame:
    """Each listed truck's maintenance cost in the month after the reports end."""
    panel = checkpointed(truck_month_panel(tables))
    model = _forecast_pipeline(seed).fit(panel.filter(F.col("next_cost").isNotNull()))
    last = panel.agg(F.max("period")).first()[0]
    return model.transform(panel.filter(F.col("period") == F.lit(last))).select(
        "truck_id",
        F.col("period").alias("last_month"),
        F.add_months("period", 1).alias("forecast_month"),
        F.col("cost").alias("last_cost"),
        F.col("cost_3m").alias("trailing_3m_cost"),
        F.col("prediction").alias("forecast_cost"),
    )


def forecast_evaluation(tables: FleetTables, seed: int = 42, test_months: int = 6) -> dict[str, float]:
    """RMSE on the last ``test_months`` months: the model against carrying the 3-month mean forward."""
    panel = checkpointed(truck_month_panel(tables).filter(F.col("next_cost").isNotNull()))
    cutoff = F.add_months(F.lit(panel.agg(F.max("period")).first()[0]), -test_months)
    model = _forecast_pipeline(seed).fit(panel.filter(F.col("period") <= cutoff))
    # Both are judged on the same rows.
    test = model.transform(panel.filter((F.col("period") > cutoff) & F.col("cost_3m").isNotNull()))
    rmse = RegressionEvaluator(labelCol="next_cost", metricName="rmse")
    return {
        "model_rmse": rmse.setPredictionCol("prediction").evaluate(test),
        "baseline_rmse": rmse.setPredictionCol("cost_3m").evaluate(test),
    }


# Equipment damage risk ----------------------------------------------------------------------


def truck_quarter_panel(tables: FleetTables) -> DataFrame:
    """Every listed truck and quarter with usage, repair and damage features.

    ``damage_next`` is 1 when the truck has an equipment-damage incident in
    the following quarter, null for the last quarter of the reports.
    """
    quarter = lambda c: F.trunc(c, "quarter").alias("period")
    usage = tables.truck_metrics.groupBy("truck_id", quarter("metric_month")).agg(
        F.avg("downtime_hours").cast("double").alias("downtime"),
        F.avg("utilization_rate").cast("double").alias("utilization"),
    )
    repairs = (
        known_truck_repairs(tables.repairs)
        .groupBy("truck_id", quarter("maintenance_date"))
        .agg(F.count(F.lit(1)).alias("repairs"), F.sum("total_cost").cast("double").alias("repair_cost"))
    )
    parsed = times.parse_time_text(F.col("incident_date"))
    damage = (
        tables.safety_incidents.filter(labels.is_incident_type(F.col("incident_type"), "Equipment Damage") & parsed.isNotNull())
        .groupBy("truck_id", quarter(F.to_date(parsed)))
        .agg(F.count(F.lit(1)).alias("damage"))
    )
    panel = (
        _periods(tables, "quarter")
        .join(usage, ["truck_id", "period"], "left")
        .join(repairs, ["truck_id", "period"], "left")
        .join(damage, ["truck_id", "period"], "left")
        .fillna({"repairs": 0, "repair_cost": 0.0, "damage": 0})
    )
    in_order = Window.partitionBy("truck_id").orderBy("period")
    make = labels.make_group(F.col("make"))
    return panel.withColumns(
        {
            "damage_next": (F.lead("damage").over(in_order) > 0).cast("int"),
            "age_years": F.datediff("period", "acquisition_date") / 365.0,
            "prior_damage": F.coalesce(F.sum("damage").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("double"),
            "make": make,
            "make_key": F.coalesce(make, F.lit("UNKNOWN")),
        }
    )


DAMAGE_NUMERIC = ("age_years", "downtime", "utilization", "repairs", "repair_cost", "damage", "prior_damage")


def _damage_pipeline() -> Pipeline:
    filled = [f"{c}_f" for c in DAMAGE_NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(DAMAGE_NUMERIC), outputCols=filled, strategy="median"),
            StringIndexer(inputCol="make_key", outputCol="make_i", handleInvalid="keep"),
            OneHotEncoder(inputCols=["make_i"], outputCols=["make_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=filled, outputCol="numeric"),
            StandardScaler(inputCol="numeric", outputCol="numeric_s", withMean=True, withStd=True),
            VectorAssembler(inputCols=["numeric_s", "make_v"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=100),
        ]
    )


def equipment_damage_risk_model(tables: FleetTables) -> DataFrame:
    """Each listed truck's probability of an equipment-damage incident in the quarter after the reports end."""
    panel = checkpointed(truck_quarter_panel(tables)).withColumn("label", F.col("damage_next").cast("double"))
    model = _damage_pipeline().fit(panel.filter(F.col("label").isNotNull()))
    return model.transform(panel.filter(F.col("label").isNull())).select(
        "truck_id",
        "make",
        "model_year",
        F.add_months("period", 3).alias("quarter_start"),
        "age_years",
        "prior_damage",
        vector_to_array("probability")[1].alias("damage_probability"),
    )


def damage_model_evaluation(tables: FleetTables, test_quarters: int = 3) -> dict[str, float]:
    """AUC of the damage model and of truck age alone on the last ``test_quarters`` quarters."""
    panel = checkpointed(truck_quarter_panel(tables).filter(F.col("damage_next").isNotNull()))
    panel = panel.withColumn("label", F.col("damage_next").cast("double"))
    cutoff = F.add_months(F.lit(panel.agg(F.max("period")).first()[0]), -3 * test_quarters)
    model = _damage_pipeline().fit(panel.filter(F.col("period") <= cutoff))
    test = model.transform(panel.filter(F.col("period") > cutoff)).withColumn("p", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return {
        "model_auc": evaluator.setRawPredictionCol("p").evaluate(test),
        "age_auc": evaluator.setRawPredictionCol("age_years").evaluate(test.fillna({"age_years": 0.0})),
    }
