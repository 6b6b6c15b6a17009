"""Column expressions shared by the jobs: cleaning, keys, names and RDF terms."""
