"""File formats by short name."""

from __future__ import annotations

# Spark ships its Avro reader and writer as a module whose short name may not be
# registered; the format class name always resolves.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def format_name(fmt: str | None) -> str:
    """Spark data source name for a file format name (parquet when None)."""
    fmt = (fmt or "parquet").strip().lower()
    return AVRO_FORMAT if fmt == "avro" else fmt
