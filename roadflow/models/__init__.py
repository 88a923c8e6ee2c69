"""Forecasting and clustering models trained on congestion windows."""
