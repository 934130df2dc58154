"""Daily pipeline: extract jobs, write and diff snapshots, log changes and publish counts."""
