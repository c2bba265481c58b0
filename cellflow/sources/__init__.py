"""Schemas, readers and writers for the feed, the engagement log and stored layers."""
