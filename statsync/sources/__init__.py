"""Readers and writers: tables, delimited files, snapshots, object stores and HTTP."""
