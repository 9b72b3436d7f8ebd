"""Output storage. Every write goes to a new directory, and existing files are never deleted."""
