"""Lazy DataFrame -> DataFrame operators: parsing, profiling, scoring, comparison."""
