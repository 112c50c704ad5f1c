"""Batch jobs that write data or deploy objects. Each is safe to rerun after an interruption."""
