"""Readers and writers: raw feeds, curated note documents, the warehouse store."""
