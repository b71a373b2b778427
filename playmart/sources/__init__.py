"""Input sources: raw tables, JSON log and song files, and file manifests."""
