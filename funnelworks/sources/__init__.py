"""Readers of the tracker export, the JSON drop lines and the page dimension, and table storage."""
