"""Readers for stored tables, the landed message log and service log lines."""
