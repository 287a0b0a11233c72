"""Preparation of training text: scoring, deduplication, joins, mixing, packing and archives.

Each module holds one operator with its own interface; ``queries`` applies the
operators to the tables of a folder.
"""
