"""Predictive models trained on historical warehouse data."""
