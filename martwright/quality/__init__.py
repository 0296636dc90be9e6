"""Data tests, audits and reconciliation."""
