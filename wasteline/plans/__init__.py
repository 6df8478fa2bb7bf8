"""Composed jobs and queries over a landing folder."""
