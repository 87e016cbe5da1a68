"""DataFrame-to-DataFrame transforms; each works with `df.transform`."""
