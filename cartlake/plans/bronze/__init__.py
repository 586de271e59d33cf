"""Bronze layer: raw source data, ingested without cleaning."""
