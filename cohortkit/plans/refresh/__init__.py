"""Run all five jobs end to end for one release, writing to a single project area."""
