"""Tests for the closecall library."""
