"""Batch jobs. Each reads from input locations, writes under an output location, and is safe to rerun."""
