"""Detect inconsistent CRM records, then publish and apply their corrections."""
