"""Readers for raw tables and marketplace export files."""
