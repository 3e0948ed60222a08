"""Idempotent end-to-end jobs that take inputs and write to an output folder."""
