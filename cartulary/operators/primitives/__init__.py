"""Relational primitives that stay parallel under data skew."""
