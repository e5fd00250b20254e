"""Data sources and sinks: input directories, the data lake and relational databases."""
