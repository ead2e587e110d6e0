"""Data sources and sinks: the message log, settings tables, file store and run history."""
