"""Output sinks: transactional tables, the outbox and labelled shards."""
