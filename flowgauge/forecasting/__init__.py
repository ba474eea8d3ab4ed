"""Forecasts and models trained on the event history."""
