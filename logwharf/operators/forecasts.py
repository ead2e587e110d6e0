"""Forecast task durations and topic volumes from past runs. Both models are fitted from a few Spark aggregates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from logwharf.frames import aggregate, with_columns
from logwharf.functions.clock import HOUR_MS, floor_to
from logwharf.functions.sql import literal


@dataclass(frozen=True)
class LinearModel:
    """A linear regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], label: str) -> LinearModel | None:
        """Fit by least squares from means and covariances computed in one pass. Return None for empty input.

        Features are scaled before solving, and constant or collinear ones get the minimum-norm solution.
        """
        columns = [*features, label]
        covariance_exprs = (
            f"array({', '.join(f'covar_pop({a}, {b})' for b in columns)})"
            for a in features
        )
        count, means, covariances = df.selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in columns)})",
            f"array({', '.join(covariance_exprs)})",
        ).first()
        if not count:
            return None
        feature_cov = np.array(covariances)[:, :-1]
        label_cov = np.array(covariances)[:, -1]
        scale = np.sqrt(np.diag(feature_cov))
        scale[scale == 0] = 1
        weights = (
            np.linalg.lstsq(
                feature_cov / np.outer(scale, scale), label_cov / scale, rcond=1e-12
            )[0]
            / scale
        )
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(features, weights.tolist())),
        )

    @property
    def prediction(self) -> str:
        """The model's prediction as a SQL expression."""
        return " + ".join(
            [
                literal(self.intercept),
                *(f"{literal(w)} * {name}" for name, w in self.weights.items()),
            ]
        )


def predict_task_times(tasks_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each task's ``actual_ms`` and its ``predicted_ms`` based on the messages and bytes it read.

    Only finished tasks from successful runs are used for training (``trained``), as others are not representative.
    """
    features = ["events_read", "bytes_read"]
    features_df = tasks_df.dropna(subset=features).join(
        runs_df.selectExpr("run_name", "status"), "run_name", "left"
    )
    labelled_df = with_columns(
        features_df,
        trained="finished_at IS NOT NULL AND status <=> 'succeeded'",
        actual_ms="unix_millis(finished_at) - unix_millis(started_at)",
    )
    model = LinearModel.fit(labelled_df.filter("trained"), features, "actual_ms")
    prediction_sql = f"double({model.prediction if model else 'NULL'}) AS predicted_ms"
    return labelled_df.selectExpr("task_id", "trained", "actual_ms", prediction_sql)


def compute_hourly_volumes(event_counts_df: DataFrame) -> DataFrame:
    """Sum event counts into a ``volume`` per topic and ``hour`` since the epoch. Hours without counts are omitted."""
    hour = f"{floor_to('bucket_ms', HOUR_MS)} DIV {HOUR_MS} AS hour"
    return aggregate(event_counts_df, ["topic", hour], volume="sum(event_count)")


def detect_volume_drops(
    volumes_df: DataFrame,
    monitored_hours: int = 72,
    half_life_hours: int = 168,
    alert_ratio: float = 0.5,
) -> DataFrame:
    """Compare ``actual`` and ``expected`` volume per topic for each of the latest hours, and set ``alert`` on a drop.

    The forecast uses only the hours before the monitored window. It is the topic's level (an exponentially
    weighted mean, which tracks growth) times an hour-of-day seasonal factor. ``volumes_df`` is scanned several
    times, so it should be materialized.
    """
    first_hour, last_hour = volumes_df.selectExpr(
        "coalesce(min(hour), 0)", "coalesce(max(hour), 0)"
    ).first()
    last_training_hour = last_hour - monitored_hours
    training_hours = max(last_training_hour - first_hour + 1, 0)
    is_training = f"hour <= {last_training_hour}"

    decay = 0.5 ** (1 / half_life_hours)
    total_weight = (1 - decay ** max(training_hours, 1)) / (1 - decay)
    weighted_sum = f"sum(IF({is_training}, volume * pow({literal(decay)}, {last_training_hour} - hour), 0))"
    levels_df = aggregate(
        volumes_df,
        ["topic"],
        level=f"greatest({weighted_sum} / {literal(total_weight)}, 0)",
    )
    seasonality = _compute_daily_seasonality(
        volumes_df.filter(is_training), first_hour, training_hours
    )

    monitored_df = levels_df.selectExpr(
        "*", f"explode(sequence({last_training_hour + 1}L, {last_hour}L)) AS hour"
    )
    comparison_df = monitored_df.join(
        volumes_df.filter(f"NOT {is_training}"), ["topic", "hour"], "left"
    ).selectExpr(
        "topic",
        f"hour * {HOUR_MS} AS hour_ms",
        "coalesce(volume, 0) AS actual",
        f"level * array({', '.join(map(literal, seasonality))})[int(pmod(hour, 24))] AS expected",
    )
    return with_columns(
        comparison_df, alert=f"actual < expected * {literal(alert_ratio)}"
    )


def _compute_daily_seasonality(
    training_df: DataFrame, first_hour: int, num_hours: int
) -> list[float]:
    """Compute each UTC hour of day's volume relative to the mean, across all topics, smoothed over adjacent hours."""
    totals = np.zeros(24)
    for hour, volume in aggregate(
        training_df, ["pmod(hour, 24) AS hour"], volume="greatest(sum(volume), 0)"
    ).collect():
        totals[hour] = volume
    if num_hours < 24 or not totals.any():
        return [1.0] * 24
    means = totals / (
        num_hours // 24 + ((np.arange(24) - first_hour) % 24 < num_hours % 24)
    )
    smoothed = sum((3 - abs(shift)) * np.roll(means, shift) for shift in range(-2, 3))
    return (smoothed / smoothed.mean()).tolist()
