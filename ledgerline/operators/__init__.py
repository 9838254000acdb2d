"""Reusable DataFrame operators: numbering, integrity rules, overlaps, changes, expansion, allocation."""
