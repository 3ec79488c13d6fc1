"""Readers and writers: input tables, raw text lines, snapshots, holdouts, models."""
