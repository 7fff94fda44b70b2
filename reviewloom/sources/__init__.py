"""Data sources for reviews and word lists, and output storage for results."""
