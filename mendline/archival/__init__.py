"""Deliver rendered documents and a manifest to the archive, and keep the job table in sync."""
