"""Table-in, table-out operators of the GPS jobs."""
