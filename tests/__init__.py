"""Test suite for the rentroll library."""
