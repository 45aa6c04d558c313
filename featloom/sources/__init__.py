"""Readers, writers and workspace directories for job tables, models and reports."""
