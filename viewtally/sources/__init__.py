"""Sources and sinks for topics, files and stored tables."""
