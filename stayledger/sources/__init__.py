"""Readers and writers for exports, feeds, database folders, CSV dumps and scratch space."""
