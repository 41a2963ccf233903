"""Composed jobs: layer rebuilds, checks and the named queries over a data folder."""
