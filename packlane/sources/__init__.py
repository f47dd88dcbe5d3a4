"""Data sources and sinks: the staging area, raw table folders and the warehouse."""
