"""Pipelines and runnable jobs that compose the operators over the stored feeds."""
