"""Readers of landed pages and stored documents, and the versioned table store."""
