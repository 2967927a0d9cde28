"""Tests for chargesift."""
