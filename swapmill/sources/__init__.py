"""Readers for external inputs: tables, the chain feed, API responses and the label file."""
