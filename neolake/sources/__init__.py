"""API ingestion: fetch, land, parse, validate and flatten responses into typed rows."""
