"""Table sources and sinks: schemas, Parquet inputs and published outputs."""
