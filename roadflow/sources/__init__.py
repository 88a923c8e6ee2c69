"""Data sources and sinks: raw documents, topics, stores and Parquet tables."""
