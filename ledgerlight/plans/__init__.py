"""Runnable plans: the report catalog and the layer jobs (ingest, enrich, marts, publish)."""
