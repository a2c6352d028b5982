"""Readers and writers: input tables, folders of files, text exports and stored output tables."""
