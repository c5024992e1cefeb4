"""Tests for the corpus operators. All texts, URLs and vectors are synthetic."""
