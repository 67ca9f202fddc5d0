"""Reusable DataFrame transformations: enrichment steps and general skew-tolerant operators."""
