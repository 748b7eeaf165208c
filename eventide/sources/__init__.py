"""Sources and sinks: the message log, its side tables, text and JSON outputs."""
