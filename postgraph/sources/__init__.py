"""Readers for the archive and graph line layouts."""
