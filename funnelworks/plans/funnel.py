"""Jobs of the funnel analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import forecast, funnel, visits
from funnelworks.plans import inputs
from funnelworks.sources.storage import new_workspace


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_dropoff(inputs.silver(spark, data_dir), inputs.pages(spark, data_dir))


def funnel_dropoff_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_dropoff_by_device(inputs.silver(spark, data_dir), inputs.pages(spark, data_dir))


def funnel_metrics_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_metrics_by_step(inputs.silver(spark, data_dir), inputs.pages(spark, data_dir))


def funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_users(inputs.stepped(spark, data_dir))


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_transitions(inputs.stepped(spark, data_dir))


def user_step_paths_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.top_paths(inputs.stepped(spark, data_dir), 20)


def markov_step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.markov_step_conversion(spark, inputs.stepped(spark, data_dir))


def markov_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.markov_removal_effect(spark, inputs.stepped(spark, data_dir))


def funnel_path_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.path_lift(inputs.stepped(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.visit_sessions(inputs.stepped(spark, data_dir))


def step_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.step_survival(inputs.stepped(spark, data_dir), inputs.last_receipt(spark, data_dir))


def next_step_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01", warehouse: str | None = None) -> DataFrame:
    """Learn from the moves before ``cutoff`` and forecast all later ones.

    Stores the model (step_forecast_model), the forecasts (step_forecasts) and the mean
    log loss of both the forecasts and the one-step chain (step_forecast_quality).
    """
    root = warehouse or new_workspace(spark, "next_step_forecast")
    forecast.moves(inputs.stepped(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/step_moves")
    moves = spark.read.parquet(f"{root}/step_moves")
    later = F.col("event_ts") >= F.lit(cutoff).cast("timestamp_ntz")
    model, chain = forecast.fit(moves.where(~later)), forecast.one_step_chain(moves.where(~later))
    model.table(spark).coalesce(1).write.mode("overwrite").parquet(f"{root}/step_forecast_model")
    both = forecast.forecast(forecast.forecast(moves.where(later), model), chain, "chain")
    both.drop("history").write.mode("overwrite").parquet(f"{root}/step_forecasts")
    made = spark.read.parquet(f"{root}/step_forecasts")
    quality = [("context tree", forecast.mean_log_loss(made, model)), ("one-step chain", forecast.mean_log_loss(made, chain, "chain"))]
    spark.createDataFrame(quality, "model string, mean_log_loss double").coalesce(1).write.mode("overwrite").parquet(f"{root}/step_forecast_quality")
    return made.select("user_id", "event_ts", "next_step", "p1", "p2", "p3", "p4")
