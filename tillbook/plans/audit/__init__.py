"""Source table audits: rows that the export drops, passes through or double-counts."""
