"""Operators that turn a crawl into training data: filter, deduplicate, mix and shard documents."""
