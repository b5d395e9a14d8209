"""Lazy query plans shared across jobs to derive the facts, calendar and star schema."""
