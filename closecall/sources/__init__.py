"""Readers for input tables and raw API responses, and the output tables written by the jobs."""
