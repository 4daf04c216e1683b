"""End-to-end runs and jobs over a folder of input tables."""
