"""End-to-end pipelines for any table, composed of operators, sources and sinks."""
