"""Relational building blocks: joins, aggregates, ranks, sets and sampling."""
