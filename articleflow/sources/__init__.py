"""Data sources and sinks: tables, topics, feeds, files and versioned stores."""
