"""Prediction, clustering and scoring models built from the event log."""
