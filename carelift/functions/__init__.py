"""Column-level building blocks (hashing, dates, text) shared by all operators."""
