"""Readers for the places readings come from: tables, CSV exports, messages."""
