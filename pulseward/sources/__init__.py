"""Sources and sinks: stored tables, job outputs, Kafka topics and shared scratch storage."""
