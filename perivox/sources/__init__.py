"""Reading the input tables and writing and reading back the outputs."""
