"""Sources and sinks: the raw feed, the message table, the route tables and the report tables."""
