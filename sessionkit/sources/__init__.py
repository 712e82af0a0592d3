"""Table readers, file sinks, versioned tables and the report store."""
