"""Table definitions, table storage, and readers for landed payloads and files."""
