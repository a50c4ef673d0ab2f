"""Tests for the text operators and the corpus pipeline."""
