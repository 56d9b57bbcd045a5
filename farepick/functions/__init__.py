"""Shared utilities: Spark SQL expression builders and helpers for processing Arrow batches in tasks."""
