"""Feed readers, schemas and layered table storage."""
