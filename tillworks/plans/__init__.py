"""End-to-end batch jobs run by a scheduler. Each job is safe to interrupt and rerun."""
