"""Batch jobs that write their results. Each overwrites its outputs, so it is safe to rerun after an interruption."""
