"""Staging table maintenance that the insert-only loads do not cover. Each job updates a table atomically."""
