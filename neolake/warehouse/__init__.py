"""The warehouse layer: dimension and fact tables built from staging."""
