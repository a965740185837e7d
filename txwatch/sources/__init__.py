"""Sources and sinks: stored tables, message codecs, Kafka and idempotent table writes."""
