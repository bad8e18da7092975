"""Jobs (read, compute, store) and the report catalogue over a data folder."""
