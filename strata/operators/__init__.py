"""Reusable DataFrame operators: filters, projections, aggregates, co-grouping, change labels, sequences, UDFs."""
