"""Readers and writers: tables, rating files, dense factor files and saved models."""
