"""Input sources: file-based and table-backed landing zones."""
