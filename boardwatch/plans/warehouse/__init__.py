"""Sync the dashboard's warehouse tables with the snapshots."""
