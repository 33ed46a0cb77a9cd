"""Incremental loads from landed JSON into staging, and the scheduled run that orchestrates them."""

__all__ = []
