"""Typed scans and snapshots of the service tables, uploads and raw web pages."""
