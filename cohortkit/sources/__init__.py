"""Data sources and sinks: releases, project areas, spreadsheets and scratch storage."""
