"""Tests for countyweave."""
