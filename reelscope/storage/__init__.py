"""File utilities, versioned folders and scratch storage for any Hadoop-compatible file system."""
