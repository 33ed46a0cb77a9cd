"""Table storage backends: Parquet directories in a data lake, metastore tables, or a relational database."""
