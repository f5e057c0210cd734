"""Fitted models: forecasts, risk scores, clusters and seasonal factors."""
