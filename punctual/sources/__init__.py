"""Readers: flight tables, raw CSV lines and ZIP archive trees."""
