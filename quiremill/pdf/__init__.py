"""Minimal PDF support to count, split and read a file's pages within one task. Malformed files are not repaired."""
