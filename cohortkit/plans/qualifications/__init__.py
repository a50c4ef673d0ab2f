"""Derive dated awards, spells and master table columns from six qualification sources."""
