"""Output storage on any Hadoop file system. Folders are published atomically and never overwritten in place."""
