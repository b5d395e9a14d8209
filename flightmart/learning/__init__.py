"""Machine learning models trained on the source tables.

Prediction jobs train only on data before their ``cutoff``, so their output can be evaluated
against later actuals.
"""

from flightmart.learning.cancellations import predict_cancellations
from flightmart.learning.clients import segment_clients, suggest_destinations
from flightmart.learning.demand import forecast_demand
from flightmart.learning.fares import predict_amounts, score_anomalies

__all__ = [
    "forecast_demand",
    "predict_amounts",
    "predict_cancellations",
    "score_anomalies",
    "segment_clients",
    "suggest_destinations",
]
