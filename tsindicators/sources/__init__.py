"""Sources and sinks: table scans, provider requests and responses, snapshots and loads."""
