"""A layered banking warehouse on Spark: land raw change logs, events, rates and
reference files; clean them into typed staging tables; model them as a star schema
with type 2 customer history, rule-based classification, point-in-time joins and
exact currency conversion; and trace any record through the layers."""

__all__ = ["session", "schemas"]
