"""Data sources and sinks: folders, topics, persisted tables and the warehouse."""
