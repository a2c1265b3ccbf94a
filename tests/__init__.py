"""Tests for gapscope."""
