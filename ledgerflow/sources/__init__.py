"""Reading and writing tables and document folders."""
