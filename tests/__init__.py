"""Tests for the giftwright package."""
