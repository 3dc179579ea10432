"""DataFrame-to-DataFrame operators: manifest, change detection, index upkeep,
matching, duplicate analysis, image variants and hashing, and signed links."""
