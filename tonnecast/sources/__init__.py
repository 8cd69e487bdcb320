"""Input schemas, readers, ingestion with quarantine, and report sinks."""
