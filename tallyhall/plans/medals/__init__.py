"""Pipelines for multi-sport games: athlete entries, medals, coaches and the rankings derived from them."""
