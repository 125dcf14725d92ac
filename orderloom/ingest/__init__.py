"""Ingestion of the nine source tables from CSV exports (validated on load) or the transactional database."""
