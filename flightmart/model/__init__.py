"""Declarative table schemas and constraints shared by batch loads, streams and audits."""
