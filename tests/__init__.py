"""Tests for the loadbay library."""
