"""Raw table schemas, readers and publishing of derived tables."""
