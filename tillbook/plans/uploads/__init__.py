"""Receiver-side jobs that process raw uploaded export files."""
