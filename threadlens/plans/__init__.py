"""Whole jobs: read a folder of tables, run the operators, store the results."""
