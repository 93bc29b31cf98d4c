"""Batch jobs. Each reads its input, runs the operators and writes to an output folder."""
