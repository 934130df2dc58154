"""Tests that run jobs on small synthetic inputs and compare against hand-computed results."""
