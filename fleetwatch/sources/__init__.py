"""Sources and sinks: declared schemas, table readers and versioned writes."""
