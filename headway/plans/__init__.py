"""End-to-end jobs: ingest, schedule refresh, model refresh and the live cycle."""
