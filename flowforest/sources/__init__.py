"""Data sources and sinks: tables, collections, capture files and reports."""
