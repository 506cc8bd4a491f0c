"""Reading graph tables and raw graph files, and writing stored results."""
