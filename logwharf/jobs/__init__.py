"""Scheduled jobs. Each job composes operators, writes their output and is safe to restart."""
