"""Forecasting and scoring models. All are deterministic and trained only on past data."""
