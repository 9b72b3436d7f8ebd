"""Readers for delivered CSV and XML files and stored raw tables."""
