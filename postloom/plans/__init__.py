"""Batch jobs. Each takes its inputs and outputs as arguments and can be rerun if interrupted."""
