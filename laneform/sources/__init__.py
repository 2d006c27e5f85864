"""Readers that turn landed raw inputs (daily report files, stored web pages) into typed tables."""
