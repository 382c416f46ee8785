"""Streaming jobs that keep the readings, dense series and features current."""
