"""Read input tables and write output tables and intermediate results."""
