"""Reading points from tables, text files and streams, and storing results."""
