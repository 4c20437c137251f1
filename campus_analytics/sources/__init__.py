"""Table schemas, scans, literal sources and sinks."""
