"""Batch jobs that read from and write to directories. Each publishes its tables atomically and is safe to rerun."""
