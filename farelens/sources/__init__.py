"""Readers for the trip workload's tables, monthly ingest, and versioned stores."""
