"""Batch jobs. Each takes an input and an output folder, and is safe to rerun after an interruption at any point."""
