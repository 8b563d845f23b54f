"""Reading and writing: base tables, the landing manifest, CSV and JSON
exports, versioned Parquet layers and catalog names."""
