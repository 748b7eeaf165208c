"""Relational operators on message-log DataFrames."""
