"""Jobs that prepare a text corpus for training: filtering, deduplication, encoding."""
