"""Tests for cohortkit."""
