"""Declarative load specifications: job parameters, fixed-width layouts and column mappings."""
