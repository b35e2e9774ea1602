"""Readers for log archives and dimension lists, stream replay, and sinks."""
