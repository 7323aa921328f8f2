"""Readers and writers: input tables, text feeds, stored tables, models and the serving store."""
