"""Retail jobs: feature engineering, model training and monthly forecasting from raw daily sales."""
