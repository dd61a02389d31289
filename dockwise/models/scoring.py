"""Batch scoring of the current tables with a saved model."""

from pyspark.sql import DataFrame

from dockwise.analytics.live import get_live_readings
from dockwise.models import demand, next_poll
from dockwise.models.linear import Model
from dockwise.transforms.stations import READING_KEY
from dockwise.transforms.weather import HOUR_KEY

_READING_PREDICTORS = {
    "predicted_bikes": next_poll.predict_bikes,
    "risk": next_poll.predict_empty_risk,
}


def predict(
    model: Model, readings: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Score each network's latest poll with a station model, or every hour with a city model."""
    if model.predicts not in _READING_PREDICTORS:
        return demand.predict_turnover(model, weather).select(*HOUR_KEY, model.predicts)
    live_readings = get_live_readings(readings, stations, *next_poll.INPUTS).drop(
        "city"
    )
    scored = _READING_PREDICTORS[model.predicts](
        model, next_poll.with_context(live_readings, stations, weather)
    )
    return scored.select(*READING_KEY, "available_bikes", model.predicts)
