"""Batch jobs that read and write a store. Each is idempotent and safe to restart if interrupted."""
