"""Sources and sinks: table loading, JSON codec, the raw feed, Kafka, stored metrics."""
