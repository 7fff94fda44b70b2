"""Batch jobs that chain operators, write the results to an output folder and return a summary."""
