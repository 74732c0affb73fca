"""Readers and writers: stored tables, raw feed lines, summary files and region documents."""
