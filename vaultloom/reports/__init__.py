"""Read-only audits and statistics over tasks, notes and the archive."""
