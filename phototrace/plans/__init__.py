"""End-to-end jobs composed from the operators: index builds, link refresh, runs."""
