"""I/O for validated inputs, job outputs, scratch tables and tables that support upserts."""
