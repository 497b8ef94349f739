"""I/O for input tables, CSV files, published tables and the shared working directory."""
