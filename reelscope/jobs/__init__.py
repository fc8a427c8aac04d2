"""Batch jobs that read folders or tables and publish their output. A rerun replaces the output atomically."""
