"""Ingestion of uploaded CSV files of repricing requests: validate, then register or quarantine."""
