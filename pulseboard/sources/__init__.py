"""Readers and writers: declared-schema table reads, JDBC, partitioned sinks, outboxes."""
