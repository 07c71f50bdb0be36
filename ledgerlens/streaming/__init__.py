"""Structured Streaming jobs that keep the cleaned lines, customer RFM
values and daily revenue current as invoice lines land."""
