"""Readers for source data and storage for job output."""
