"""Tests for the LLM training data operators. All texts here are synthetic."""
