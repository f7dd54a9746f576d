"""Jobs that read feeds or tables, apply operators and write the results."""
