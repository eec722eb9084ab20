"""Readers and writers: claim tables, CSV folders, JSON reports and model bundles."""
