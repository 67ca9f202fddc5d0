"""Structured Streaming jobs that incrementally update tables as files land.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. State is kept
in tables rather than executor memory, and a micro-batch writes in proportion to what it changes.
"""
