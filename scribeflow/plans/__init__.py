"""Pipelines built from the operators, the reports over them and table storage."""
