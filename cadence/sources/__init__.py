"""Readers, validators and writers of the catalogue tables."""
