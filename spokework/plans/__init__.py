"""Stateful, idempotent jobs that combine sources, operators and sinks."""
