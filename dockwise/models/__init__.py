"""Models trained on historical data: demand, next-poll prediction, usage types and anomalies."""
