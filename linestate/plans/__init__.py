"""Multi-step jobs that modify stored data: setup, loads, corrections and reports."""
