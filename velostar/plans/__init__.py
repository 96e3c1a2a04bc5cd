"""End-to-end batch jobs: star transform, archive ingest, warehouse loads."""
