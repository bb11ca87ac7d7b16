"""Readers for service tables, object storage, inventories, manifests, and queue and state exports."""
