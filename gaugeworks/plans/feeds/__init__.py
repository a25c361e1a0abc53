"""Feed ingestion pipeline for uploads: route, read, stage, validate, publish, audit, notify."""
