"""Skew-resistant execution strategies that distribute hot keys across multiple tasks."""
