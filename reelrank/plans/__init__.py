"""End-to-end batch jobs and named queries over a folder of input tables."""
