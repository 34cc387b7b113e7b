"""Input sources: lake datasets, stored Avro files, queues and brokers."""
