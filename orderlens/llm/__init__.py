"""Jobs that turn a text corpus into training data: cleaning, deduplication, scans, packing.

Each module holds one operator with a general interface and the registered query that
applies it to a whole table. Nothing outside this subpackage imports it.
"""
