"""Idempotent batch jobs that update the warehouse and are safe to rerun after a partial failure."""
