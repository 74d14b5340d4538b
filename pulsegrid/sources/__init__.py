"""Readers and writers: schemas, the column dictionary, versioned stores, GeoParquet and documents."""
