"""Tests for the staymart library."""
