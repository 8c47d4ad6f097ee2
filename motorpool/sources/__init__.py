"""Readers, sinks, stages and extraction from stored pages."""
