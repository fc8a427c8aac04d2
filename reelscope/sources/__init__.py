"""Sources and sinks: the input tables, CSV, JSON and printed reports."""
