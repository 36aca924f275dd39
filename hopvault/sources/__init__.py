"""Readers of the landed snapshots and of the paged source's recorded replies."""
