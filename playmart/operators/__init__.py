"""Reusable operators composed from DataFrame calls: keys, top-k, sessions, sketches,
graphs, sampling and models."""
