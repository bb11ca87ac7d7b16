"""Output sinks: tables with per-batch commits, and chunk files."""
