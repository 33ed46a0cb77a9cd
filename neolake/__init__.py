"""Incremental loads, run control and a warehouse for near-Earth object feeds, on PySpark."""
