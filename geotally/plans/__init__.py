"""End-to-end batch queries, each a function of (session, tables folder)."""
