"""Pipelines built from the operators: the star model, the windowed loader,
table layouts and analytical questions."""
