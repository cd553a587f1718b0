"""Cashier analytics: revenue, shifts, refunds and anomaly detection."""
