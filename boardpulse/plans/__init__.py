"""End-to-end batch jobs that read from a source, apply operators and write to a sink."""
