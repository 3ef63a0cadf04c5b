"""Readers: table folders, landed responses, JSON Lines files and the catalog."""
