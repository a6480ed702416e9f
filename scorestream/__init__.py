"""Batch and streaming analytics for scored game-event feeds, built on Spark DataFrames.

Raw export lines or stream messages are parsed into typed events, bad
records are counted and set aside, and scores are totalled per user, per team
and per event-time window into result tables. Batch and Structured Streaming
jobs share the same DataFrame operators.
"""
