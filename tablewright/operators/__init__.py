"""DataFrame -> DataFrame operators: partitioning, overwrite, schema and type conformance, writes."""
