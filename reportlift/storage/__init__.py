"""Dataset storage: table definitions, physical layout and resumable writes."""
